"""Text embedding with a user-supplied model, such as a pretrained sentence encoder."""

import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from vigilake.operators import vector_tasks

cloudpickle.register_pickle_by_value(vector_tasks)

EmbedFunction = Callable[[list[str]], Sequence[Sequence[float]]]


@dataclass(frozen=True)
class TextModel:
    """An embedding model that maps texts to vectors of a fixed dimension.

    ``load`` runs once per task and returns a function that embeds a list of texts, so weights
    can be read from shared storage on the executor instead of being serialized with the job.
    Stored vectors are keyed by ``name``, so use a new name for each model version.
    """

    name: str
    width: int
    load: Callable[[], EmbedFunction]
    texts_per_call: int = 1024

    def __post_init__(self) -> None:
        if not self.name or min(self.width, self.texts_per_call) < 1:
            raise ValueError(
                "a model needs a name, a positive width and a positive call size"
            )

    def embedding(self, text: Column) -> Column:
        """Embed a text column, treating null as empty. Fails on a wrong shape or non-finite value."""
        name = self.name
        width = self.width
        load = self.load
        batch_size = self.texts_per_call

        @F.arrow_udf("array<float>")
        def embed_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            embed = load()
            for batch in batches:
                for start in range(0, len(batch), batch_size):
                    texts = batch.slice(start, batch_size).fill_null("").to_pylist()
                    vectors = np.asarray(embed(texts), np.float32)
                    if (
                        vectors.shape != (len(texts), width)
                        or not np.isfinite(vectors).all()
                    ):
                        raise ValueError(
                            f"{name} must give {width} finite values for each text"
                        )
                    yield vector_tasks.as_lists(vectors)

        return embed_texts.asNondeterministic()(text)


def create_token_count_model(width: int = 768) -> TextModel:
    """Create a baseline model that needs no weights: L2-normalised, CRC-32-hashed token counts."""

    def embed(texts: list[str]) -> np.ndarray:
        words = pc.split_pattern_regex(pa.array(texts, pa.string()), r"[^\pL\p{Nd}]+")
        is_token = pc.not_equal(words.flatten(), "")
        tokens = words.flatten().filter(is_token).dictionary_encode()
        buckets = [
            zlib.crc32(word.lower().encode()) % width
            for word in tokens.dictionary.tolist()
        ]
        row_indices = pc.list_parent_indices(words).filter(is_token).to_numpy()
        flat_indices = row_indices * width + np.array(buckets, np.int64)[tokens.indices]
        counts = np.bincount(flat_indices, minlength=len(texts) * width)
        return vector_tasks.unit_rows(counts.reshape(len(texts), width))

    return TextModel(f"token-counts-{width}", width, lambda: embed)
