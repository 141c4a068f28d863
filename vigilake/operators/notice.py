"""The disclaimer attached to every result that could be mistaken for evidence of risk."""

from pyspark.sql import DataFrame

DISCLAIMER = (
    "These figures count reports that someone chose to file. They show neither how often events "
    "happen nor what caused them, and they are no basis for the care of any patient."
)


def with_disclaimer(df: DataFrame) -> DataFrame:
    """Store the disclaimer in the first column's metadata, which is preserved in Parquet files."""
    return df.withMetadata(df.columns[0], {"notice": DISCLAIMER, "comment": DISCLAIMER})


def get_disclaimer(df: DataFrame) -> str | None:
    """Return the disclaimer from the column metadata, if present."""
    return next(
        (f.metadata["notice"] for f in df.schema if "notice" in f.metadata), None
    )
