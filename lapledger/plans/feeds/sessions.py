"""Select the qualifying and race sessions for each meeting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    lit,
    min_by,
    struct,
    when,
)

QUALIFYING = "Qualifying"
RACE = "Race"


def select_sessions(
    sessions_df: DataFrame,
    keywords: Sequence[str] = (QUALIFYING, RACE),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return one row per meeting and keyword with the first session whose name contains it.

    "Sprint Qualifying" is therefore selected if it is listed first. `exact_session_key` identifies
    the first exact name match, and `matches` counts the substring matches.
    """
    name, seq = col("session_name"), col("seq")
    match_exprs = [
        struct(
            lit(keyword).alias("wanted"),
            min_by("session_key", when(name.contains(keyword), seq)).alias(
                "session_key"
            ),
            min_by(name, when(name.contains(keyword), seq)).alias("session_name"),
            count_if(name.contains(keyword)).alias("matches"),
            min_by("session_key", when(name == keyword, seq)).alias(
                "exact_session_key"
            ),
        )
        for keyword in keywords
    ]
    matches_df = sessions_df.groupBy(*scope, "meeting_key").agg(
        array(*match_exprs).alias("choices")
    )
    return matches_df.select(*scope, "meeting_key", inline("choices"))


def get_session_keys(
    sessions_df: DataFrame,
    keywords: Sequence[str] = (QUALIFYING, RACE),
    scope: Sequence[str] = (),
    exact: bool = False,
) -> DataFrame:
    """Return the first matching `session_key` per meeting and keyword, if there is one.

    If `exact` is true, match the full session name instead of a substring.
    """
    name = col("session_name")
    keyword = col("wanted")
    return (
        sessions_df.withColumn("wanted", explode(lit(list(keywords))))
        .filter(name == keyword if exact else name.contains(keyword))
        .groupBy(*scope, "meeting_key", "wanted")
        .agg(min_by("session_key", "seq").alias("session_key"))
        .filter(col("session_key").isNotNull())
    )
