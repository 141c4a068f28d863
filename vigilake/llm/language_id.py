"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's reference text, which
a suffix automaton finds in one step per byte. Encoding a phrase costs log2(reference length) bits,
so the total cost of all phrases, per byte of text, estimates the cross entropy. The language with
the lowest estimate is predicted.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilake.frames import materialize_for_join, materialize, top_per_key
from vigilake.llm.batches import Batches, concat_ranges, rebatch_by_text_size
from vigilake.llm.common import select_id_and_text, broadcast_worker_factory

UNDETERMINED_LANGUAGE = "und"

_PASSAGE_PATTERN = r"(?s).{1,128}"
# Texts are split into chunks for vectorized parsing; each chunk starts a new phrase.
_CHUNK_BYTES = 1024


def fit_references(
    labeled_docs: DataFrame,
    sample_documents: int = 500,
    bytes_per_language: int = 32 << 10,
    total_bytes: int = 256 << 10,
) -> dict[str, str]:
    """Sample a reference text for each language from rows of ``text`` and ``lang``.

    At most ``sample_documents`` distinct texts per language are sampled by hash, and their passages
    are concatenated in hash order to fill ``bytes_per_language``. With many languages, ``total_bytes``
    is split evenly instead, which bounds the automata size (at most two states per byte).
    Rows with a null language or no letters are ignored.
    """
    valid_docs = labeled_docs.where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    hashed_docs = valid_docs.select("lang", "text", F.xxhash64("text").alias("draw"))
    hashes = hashed_docs.select("lang", "draw").distinct()
    sampled_hashes = materialize_for_join(
        top_per_key(hashes, ["lang"], ["draw"], sample_documents, "place")
    )
    sampled_docs = hashed_docs.join(sampled_hashes, ["lang", "draw"], "left_semi")
    passage = F.explode(F.regexp_extract_all("text", F.lit(_PASSAGE_PATTERN), 0)).alias(
        "passage"
    )
    passages = materialize(sampled_docs.select("lang", passage).distinct())
    n_languages = passages.select("lang").distinct().count()
    byte_budget = min(bytes_per_language, total_bytes // max(n_languages, 1))
    passage_bytes = F.octet_length("passage")
    window = Window.partitionBy("lang").orderBy(F.xxhash64("passage"), "passage")
    with_offsets = passages.withColumn(
        "start", F.sum(passage_bytes).over(window) - passage_bytes
    )
    references: dict[str, str] = {}
    for row in (
        with_offsets.where(F.col("start") <= byte_budget)
        .orderBy("lang", "start")
        .collect()
    ):
        references[row.lang] = references.get(row.lang, "") + row.passage
    return references


def build_suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Build the transitions of a suffix automaton, which matches every substring from state 0."""
    transitions: list[dict[int, int]] = [{}]
    suffix_link, depth, last = [-1], [0], 0
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        depth.append(depth[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = suffix_link[last] = transitions[state][symbol]
        if depth[target] > depth[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_link.append(suffix_link[target])
            depth.append(depth[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_link[state]
    return transitions


def _build_transition_table(symbols: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Flatten a suffix automaton into a transition table that starts a new phrase on a mismatch.

    Each entry is the offset of the next state's row. The first ``alphabet_size`` rows represent a
    new phrase starting with each symbol, and the next row represents the start of a chunk.
    """
    transitions = build_suffix_automaton(symbols.tolist())
    first_state = alphabet_size + 1
    table = np.tile(
        np.arange(alphabet_size, dtype=np.int32), (first_state + len(transitions), 1)
    )
    for state, outgoing in enumerate(transitions, first_state):
        for symbol, target in outgoing.items():
            table[state, symbol] = first_state + target
    for symbol, target in transitions[0].items():
        table[symbol] = table[first_state + target]
    table *= alphabet_size
    return table.ravel()


def _to_lowercase_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    _, offsets, data = lowercased.buffers()
    return np.frombuffer(data, np.uint8), np.frombuffer(
        offsets, np.int32, len(lowercased) + 1
    )


class CrossParser:
    """Counts the phrases needed to parse texts against each language's reference, ignoring case."""

    def __init__(self, references: list[str]):
        data, offsets = _to_lowercase_bytes(pa.array(references, pa.string()))
        # ASCII digits, punctuation and whitespace carry little signal, so map them to one symbol.
        byte_map = np.array(
            [b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)]
        )
        known_bytes = np.where(np.isin(byte_map, byte_map[data]), byte_map, 0)
        self._symbols = np.unique(known_bytes, return_inverse=True)[1].astype(np.uint8)
        self._width = int(self._symbols.max()) + 1
        encoded_references = np.split(self._symbols[data[: offsets[-1]]], offsets[1:-1])
        self._tables = [
            _build_transition_table(symbols, self._width)
            for symbols in encoded_references
        ]
        self.bits_per_phrase = np.log2(np.diff(offsets) + 1)

    def phrases(self, texts: pa.Array) -> np.ndarray:
        """Return a matrix of phrase counts with one row per text and one column per language."""
        data, offsets = _to_lowercase_bytes(texts)
        chunk_counts = -(-np.diff(offsets) // _CHUNK_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), chunk_counts)
        starts = offsets[text_indices] + _CHUNK_BYTES * concat_ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        lengths = np.minimum(offsets[text_indices + 1] - starts, _CHUNK_BYTES)
        longest_first = np.argsort(-lengths, kind="stable")
        starts = starts[longest_first]
        lengths = lengths[longest_first]
        start_state = self._width**2
        states = np.full((len(self._tables), len(starts)), start_state, np.int32)
        counts = np.zeros_like(states)
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        for step, n_active in enumerate(active_counts.tolist()):
            states = (
                states[:, :n_active] + self._symbols[data[starts[:n_active] + step]]
            )
            for lang_index, table in enumerate(self._tables):
                states[lang_index] = table.take(states[lang_index])
            counts[:, :n_active] += states < start_state
        return np.column_stack(
            [np.bincount(text_indices[longest_first], c, len(texts)) for c in counts]
        )


def _predict_languages(
    parser: CrossParser, languages: list[str], texts: pa.Array
) -> dict[str, pa.Array]:
    bits = parser.phrases(texts) * parser.bits_per_phrase
    min_bits = bits.min(axis=1)
    extra_phrases = (bits - min_bits[:, None]) / parser.bits_per_phrase.mean()
    n_bytes = np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), 1)
    has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    predictions = pa.array(languages).take(bits.argmin(axis=1))
    return {
        "lang_pred": pc.if_else(has_letter, predictions, UNDETERMINED_LANGUAGE),
        "score": pc.if_else(has_letter, 1 / np.exp(-extra_phrases).sum(axis=1), 0.0),
        "bits_per_byte": pc.if_else(has_letter, min_bits / n_bytes, None),
    }


def identify_languages(docs: DataFrame, references: Mapping[str, str]) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte`` for each row's full text.

    The score (0 to 1) is the predicted language's softmax probability, where each extra phrase makes
    a language e times less likely. Ties go to the language that sorts first. If a text is null or
    has no letters, or ``references`` is empty, the result is ``und`` with score 0 and null entropy.
    Duplicate rows and null ids pass through, other columns are ignored, and no shuffle is needed.
    """
    if not references:
        return select_id_and_text(docs).select(
            "doc_id",
            F.lit(UNDETERMINED_LANGUAGE).alias("lang_pred"),
            F.lit(0.0).alias("score"),
            F.lit(None).cast("double").alias("bits_per_byte"),
        )
    languages = sorted(references)
    get_parser = broadcast_worker_factory(
        docs.sparkSession, CrossParser, [references[name] for name in languages]
    )

    def predict_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            predictions = _predict_languages(get_parser(), languages, batch["text"])
            yield pa.record_batch({"doc_id": batch["doc_id"], **predictions})

    schema = "doc_id long, lang_pred string, score double, bits_per_byte double"
    return select_id_and_text(docs).mapInArrow(predict_batches, schema)
