"""Dimensions encoded in ad names.

An ad name has the form ``code_region_creative_gender_MINxMAX_audience[_anything]``. The whole name has to
match; a name that does not match gives null for all seven parts and the row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Naming form of ad names: code of ASCII letters, digits or commas; region; creative; gender M, F or 0;
# ages MIN x MAX; audience; then nothing or '_' and anything. (?s) lets the tail hold line breaks.
AD_NAME_PATTERN = r"(?s)\A[A-Za-z0-9,]+_[^_]+_[^_]+_[MF0]_[0-9]+[xX][0-9]+_[^_]+(_.*)?\z"

AD_NAME_FIELDS = ("code", "region", "creative", "gender", "age_min", "age_max", "audience")


def ad_name_parts(name: Column) -> Column:
    """Struct of code, region, creative, gender, age_min, age_max and audience for an ad name.

    After the full-string match no part but the tail can hold '_', so a split with a limit of seven yields
    the parts directly; ages are split on 'x' or 'X'. Text parts and gender are lowercased; ages beyond
    the 32-bit range give null.
    """
    parts = F.when(name.rlike(AD_NAME_PATTERN), F.split(name, "_", 7))
    ages = F.split(parts.getItem(4), "[xX]", 2)
    return F.struct(
        F.lower(parts.getItem(0)).alias("code"),
        F.lower(parts.getItem(1)).alias("region"),
        F.lower(parts.getItem(2)).alias("creative"),
        F.lower(parts.getItem(3)).alias("gender"),
        ages.getItem(0).try_cast("int").alias("age_min"),
        ages.getItem(1).try_cast("int").alias("age_max"),
        F.lower(parts.getItem(5)).alias("audience"),
    )
