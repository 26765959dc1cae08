"""Column expressions for titles and artist credits."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def split_artist_credit(credit: Column | str) -> Column:
    """Split a comma-separated artist credit into distinct, trimmed, non-empty names."""
    artists = F.transform(F.split(credit, ","), lambda artist: F.trim(artist))
    return F.array_distinct(F.array_remove(artists, ""))


def spelling_key(name: str) -> Column:
    """Build a match key for a column by normalizing case, whitespace and Unicode form.

    Spark has no Unicode normalization, so non-ASCII values go through a pandas UDF. Deduplicate
    the input first.
    """

    @F.pandas_udf(StringType())
    def lowercase_nfc(texts: pd.Series) -> pd.Series:
        return texts.str.lower().str.normalize("NFC")

    non_ascii = F.when(F.octet_length(name) != F.char_length(name), F.col(name))
    normalized = F.coalesce(lowercase_nfc(non_ascii), F.lower(name))
    return F.trim(F.regexp_replace(normalized, r"[ \t\r\n]+", " "))
