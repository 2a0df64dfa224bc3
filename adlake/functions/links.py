"""Store URLs of promoted apps and tracking links of creatives."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Store URL prefixes whose tail (letters, digits, '_' and '.') is the app package or store id.
PLAY_STORE_PREFIX = "http://play.google.com/store/apps/details?id="
ITUNES_PREFIX = "https://itunes.apple.com/app/"
PLAY_STORE_PATTERN = r"\Ahttp://play\.google\.com/store/apps/details\?id=([A-Za-z0-9_.]*)\z"
ITUNES_PATTERN = r"\Ahttps://itunes\.apple\.com/app/([A-Za-z0-9_.]*)\z"

# Tracking link form: a letter, anything, '&g=', code (a letter then anything), '&ch=', channel (a letter
# then anything). Greedy repetitions, so the code runs to the last '&ch='.
TRACKING_LINK_PATTERN = r"(?s)\A[a-zA-Z].*&g=([a-zA-Z].*)&ch=([a-zA-Z].*)\z"


def store_kind(url: Column) -> Column:
    """'play', 'itunes' or null for a promoted-object store URL."""
    return (
        F.when(url.rlike(PLAY_STORE_PATTERN), F.lit("play"))
        .when(url.rlike(ITUNES_PATTERN), F.lit("itunes"))
    )


def store_package(url: Column) -> Column:
    """App package (Play) or store id (iTunes) from a store URL; null when the URL has another form."""
    return (
        F.when(url.rlike(PLAY_STORE_PATTERN), F.regexp_extract(url, PLAY_STORE_PATTERN, 1))
        .when(url.rlike(ITUNES_PATTERN), F.regexp_extract(url, ITUNES_PATTERN, 1))
    )


def link_channel(link: Column) -> Column:
    """Struct of game ``code`` and ``channel`` from a tracking link; both null when it does not match."""
    ok = link.rlike(TRACKING_LINK_PATTERN)
    return F.struct(
        F.when(ok, F.regexp_extract(link, TRACKING_LINK_PATTERN, 1)).alias("code"),
        F.when(ok, F.regexp_extract(link, TRACKING_LINK_PATTERN, 2)).alias("channel"),
    )
