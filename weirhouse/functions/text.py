"""Text normalization and tokenization, so that equivalent spellings compare as equal."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from weirhouse.functions.columns import ColumnOrName


def _normalize_and_lowercase(text: ColumnOrName, form: str) -> Column:
    """Normalize and lowercase text in an Arrow UDF, since Spark has no Unicode normalization."""

    @F.arrow_udf("string")
    def normalize_lower_udf(values: pa.Array) -> pa.Array:
        return pc.utf8_lower(pc.utf8_normalize(values, form))

    return normalize_lower_udf(text)


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase text, strip accents, and collapse and trim whitespace."""
    unaccented = F.regexp_replace(_normalize_and_lowercase(text, "NFD"), r"\p{Mn}+", "")
    return F.trim(F.regexp_replace(unaccented, r"[ \t\r\n]+", " "))


def tokenize(text: ColumnOrName) -> Column:
    """Split text into word and pictograph tokens, normalizing case and Unicode form."""
    token_pattern = F.lit(r"[\p{L}\p{M}\p{N}]+|\p{So}")
    return F.regexp_extract_all(
        _normalize_and_lowercase(text, "NFKD"), token_pattern, 0
    )
