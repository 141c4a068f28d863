"""Check that the documentation stays in sync with the code."""

import re
from pathlib import Path

from vigilake.queries.catalog import QUERIES
from vigilake.sources.tables import Table

DOCS_DIR = Path(__file__).parents[1] / "docs"


def test_every_catalog_query_is_documented_with_its_summary():
    documented = re.findall(
        r"^\| `(\w+)` \| (.*) \|$", (DOCS_DIR / "queries.md").read_text(), re.MULTILINE
    )
    assert dict(documented) == {
        name: query.__doc__.splitlines()[0] for name, query in QUERIES.items()
    }


def test_every_stored_table_is_documented(store):
    members = [getattr(store, name) for name in dir(store)] + list(
        store.curated.values()
    )
    paths = [
        m.path.removeprefix(f"{store.root}/") for m in members if isinstance(m, Table)
    ]
    guide = (DOCS_DIR / "store.md").read_text()
    assert [
        p for p in paths if f"`{p}`" not in guide and not p.startswith("progress/")
    ] == []
