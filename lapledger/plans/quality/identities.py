"""Entity resolution for drivers across the season files, the feeds and the archive.

Neither name nor car number is a reliable key: names can be misspelt or shared, and numbers can be
reused or changed. The matching rules are:

1. Spellings are clustered if they differ only in case, accents or spacing, or if they are within
   an edit distance of two and also share a car number or a driver code.
2. A name with two countries is split into two people, unless both share a car number or a team.
3. A name is further split into the maximum number of people who race under it concurrently. Other
   seasons are assigned to the best weighted match on car number, team, country and code.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    dense_rank,
    desc,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    md5,
    min_by,
    mode,
    row_number,
    struct,
    to_json,
    trim,
    upper,
    when,
)

from lapledger.functions.cells import extract_file_year, has_text, parse_unsigned_int
from lapledger.functions.names import normalize_name
from lapledger.operators.graphs import connected_components
from lapledger.operators.joins import LookupTable, join_lookup
from lapledger.operators.keyed import union_by_name, union_with_label
from lapledger.operators.spelling import fuzzy_self_join
from lapledger.plans.seasons.codes import join_by_kind, get_latest_name_codes
from lapledger.runtime import stage

# Mentions of a name and number needed in a season's files or feed to rule out a typo or one-off.
MIN_REGULAR_MENTIONS = 4
# Weight of each shared attribute when matching a season to a person.
MATCH_ATTRIBUTE_WEIGHTS = {"car_no": 8, "team": 4, "country_code": 2, "code": 1}

_APPEARANCE_KEY = ["source", "season_id", "car_no", "name"]
_STINT_KEY = ["label", "season_id", "car_no"]


def mentions(
    lines: DataFrame, feed_drivers: DataFrame, archive_drivers: DataFrame
) -> DataFrame:
    """Union the rows that have a driver name from all three sources into a common schema."""
    sources = {
        "files": lines.select(
            "season_id",
            "track",
            parse_unsigned_int("car_no").cast("long").alias("car_no"),
            col("driver").alias("name"),
            col("team").alias("team_name"),
            extract_file_year("file_name").alias("year"),
        ),
        "feeds": feed_drivers.withColumnsRenamed(
            {"driver_number": "car_no", "full_name": "name"}
        ),
        "archive": archive_drivers.withColumnsRenamed(
            {"driver_id": "car_no", "driver_name": "name"}
        ),
    }
    return union_with_label("source", sources).filter(trim("name") != "")


def resolve_identities(driver_mentions: DataFrame, codes: DataFrame) -> DataFrame:
    """Assign a `person_id` to each distinct source, season, car number and name from `mentions`.

    IDs are deterministic for a given input, but a new spelling can change a person's ID.
    """
    appearances = stage(_aggregate_appearances(driver_mentions))
    name_clusters = _cluster_name_variants(appearances, codes).toDF("text", "family")
    with_codes = join_by_kind(
        appearances, get_latest_name_codes(codes), "driver", {"name": "name"}, "code"
    )
    clustered = LookupTable(name_clusters, ["text"], asked=appearances).join(
        with_codes, "left"
    )
    clustered = stage(clustered.withColumn("family", coalesce("family", "text")))
    labelled = stage(_label_by_country(clustered))

    person_id = md5(concat_ws(" ", "label", "namesake"))
    resolved = stage(
        _disambiguate_namesakes(labelled, driver_mentions).withColumn(
            "person_id", person_id
        )
    )
    canonical_names = _get_most_frequent_value(
        resolved, ["person_id"], trim("name"), "person_name"
    )
    return join_lookup(resolved, canonical_names, ["person_id"]).select(
        *_APPEARANCE_KEY, "mentions", "person_id", "person_name", "country_code"
    )


def _aggregate_appearances(driver_mentions: DataFrame) -> DataFrame:
    team = when(has_text("team_name"), col("team_name"))
    return (
        driver_mentions.groupBy(*_APPEARANCE_KEY)
        .agg(
            count("*").alias("mentions"),
            F.max(when(has_text("country_code"), upper("country_code"))).alias(
                "country_code"
            ),
            mode(team, deterministic=True).alias("team"),
            F.max("year").alias("year"),
        )
        .withColumns({"text": normalize_name("name"), "team": normalize_name("team")})
    )


def _cluster_name_variants(appearances: DataFrame, codes: DataFrame) -> DataFrame:
    driver_codes = codes.filter((col("kind") == "driver") & has_text("code"))
    attributes = union_by_name(
        [
            appearances.selectExpr("text", "'car ' || car_no AS clue"),
            driver_codes.select(
                normalize_name("name").alias("text"), expr("'code ' || code AS clue")
            ),
        ]
    )
    attributes = stage(attributes.dropna().distinct())
    candidate_pairs = join_lookup(attributes, fuzzy_self_join(attributes), ["text"])
    confirmed_pairs = candidate_pairs.join(
        attributes.toDF("match", "clue"), ["match", "clue"]
    )
    return connected_components(confirmed_pairs.select("text", "match"))


def _get_most_frequent_value(
    df: DataFrame, keys: list[str], value: Column, alias: str
) -> DataFrame:
    """Return the non-null value with the most mentions per key, breaking ties by lowest value."""
    counts = (
        df.filter(value.isNotNull())
        .groupBy(*keys, value.alias(alias))
        .agg(F.sum("mentions").alias("votes"))
    )
    return counts.groupBy(*keys).agg(
        min_by(alias, struct(-col("votes"), alias)).alias(alias)
    )


def _extract_match_attributes(
    df: DataFrame, keys: list[str], columns: list[str]
) -> DataFrame:
    """Unpivot the distinct non-null values of `columns` per key into `clue` and `weight` rows."""
    attributes = [
        struct(
            concat(lit(f"{column} "), col(column).cast("string")).alias("clue"),
            lit(MATCH_ATTRIBUTE_WEIGHTS[column]).alias("weight"),
        )
        for column in columns
    ]
    return df.select(*keys, inline(array(*attributes))).dropna(subset="clue").distinct()


def _label_by_country(clustered: DataFrame) -> DataFrame:
    """Add a `label` per name cluster and country, merging countries that share a number or team.

    A missing country is imputed from the same car number, falling back to the whole name cluster.
    """
    country = col("country_code")
    label = to_json(struct("family", "country_code"))
    with_country = clustered.dropna(subset="country_code").withColumn("label", label)
    attributes = stage(
        _extract_match_attributes(with_country, ["family", "label"], ["car_no", "team"])
    )
    min_labels = attributes.groupBy("family", "clue").agg(F.min("label").alias("first"))
    components = connected_components(
        join_lookup(attributes, min_labels, ["family", "clue"]).select("label", "first")
    )

    imputed = clustered
    for keys in (["family", "car_no"], ["family"]):
        lookup = LookupTable(
            _get_most_frequent_value(clustered, keys, country, "usual"),
            keys,
            asked=clustered,
        )
        imputed = lookup.join(imputed, "left").withColumn(
            "country_code", coalesce(country, "usual")
        )
        imputed = imputed.drop("usual")
    label_mapping = components.toDF("label", "tie")
    merged = join_lookup(
        imputed.withColumn("label", label), label_mapping, ["label"], "left"
    )
    return merged.withColumn("label", coalesce("tie", "label")).drop("tie")


def _disambiguate_namesakes(
    labelled: DataFrame, driver_mentions: DataFrame
) -> DataFrame:
    """Add `namesake`, a 1-based index that distinguishes people who share a `label`.

    The year with the most concurrent drivers defines the reference identities. A season's car
    number that shares no attribute with any of them falls back to its rank among concurrent cars.
    """
    is_regular = (col("mentions") >= MIN_REGULAR_MENTIONS) | (
        col("source") == "archive"
    )
    regular_drivers = labelled.filter(is_regular & isnotnull("car_no"))
    concurrent_cars = stage(
        _find_concurrent_car_numbers(regular_drivers, driver_mentions)
    )
    peak_periods = concurrent_cars.groupBy("label").agg(
        F.max(struct("rank", "period")).period.alias("period")
    )
    identities = join_lookup(concurrent_cars, peak_periods, ["label", "period"]).join(
        regular_drivers, _STINT_KEY
    )
    # Only match on attributes that identify exactly one person.
    unique_attributes = (
        _extract_match_attributes(
            identities, ["label", "rank"], list(MATCH_ATTRIBUTE_WEIGHTS)
        )
        .groupBy("label", "clue")
        .agg(F.min("rank").alias("rank"), count("*").alias("people"))
        .filter("people = 1")
    )

    # Assign typos and one-off drives to the season's most frequent car number.
    season_key = ["label", "season_id"]
    match_key = ["label", "season_id", "stint"]
    primary_numbers = _get_most_frequent_value(
        labelled, season_key, col("car_no"), "usual_number"
    )
    stint = coalesce(when(is_regular, col("car_no")), "usual_number", lit(-1))
    stints = stage(
        join_lookup(labelled, primary_numbers, season_key, "left").withColumn(
            "stint", stint
        )
    )

    matches = join_lookup(
        _extract_match_attributes(stints, match_key, list(MATCH_ATTRIBUTE_WEIGHTS)),
        unique_attributes,
        ["label", "clue"],
    )
    fallbacks = concurrent_cars.withColumnRenamed("car_no", "stint").withColumn(
        "weight", lit(0)
    )
    candidates = union_by_name([matches, fallbacks]).withColumnRenamed(
        "weight", "mentions"
    )
    best_matches = _get_most_frequent_value(
        candidates, match_key, col("rank"), "namesake"
    )
    return join_lookup(stints, best_matches, match_key, "left").fillna({"namesake": 1})


def _find_concurrent_car_numbers(
    regular_drivers: DataFrame, driver_mentions: DataFrame
) -> DataFrame:
    """Return each label's concurrent regular car numbers, with their `rank` within a `period`.

    Seasons in the same year are concurrent. Within a season, numbers are concurrent only if they
    share two meetings, or one for different teams. A number that only replaces another is excluded.
    """
    # A label with one number in a season cannot overlap, so skip rechecking its mentions.
    season_window = Window.partitionBy("label", "season_id")
    has_multiple_cars = F.min("car_no").over(season_window) < F.max("car_no").over(
        season_window
    )
    ambiguous = regular_drivers.select(
        *_APPEARANCE_KEY, "label", has_multiple_cars.alias("several")
    ).filter("several")
    ambiguous_mentions = LookupTable(
        stage(ambiguous.drop("several")), _APPEARANCE_KEY, driver_mentions
    ).join(driver_mentions)
    meetings = ambiguous_mentions.groupBy("label", "season_id", "source", "track").agg(
        count_distinct("car_no").alias("cars"),
        count_distinct("team_name").alias("teams"),
    )
    meeting_counts = meetings.groupBy("label", "season_id", "cars").agg(
        count("track").alias("meetings"), F.max("teams").alias("teams")
    )
    confirmed_cars = when(col("meetings") > 1, col("cars")).otherwise(
        least("cars", "teams")
    )
    max_concurrent = greatest(F.max(confirmed_cars), lit(1)).alias("crowd")
    concurrent_counts = meeting_counts.groupBy("label", "season_id").agg(max_concurrent)

    period_window = Window.partitionBy("label", "period").orderBy("car_no")
    period = coalesce(
        F.max("year").over(season_window).cast("string"), expr("'season ' || season_id")
    )
    return (
        regular_drivers.dropna(subset="season_id")
        .groupBy(*_STINT_KEY)
        .agg(F.sum("mentions").alias("mentions"), F.max("year").alias("year"))
        .join(concurrent_counts, ["label", "season_id"], "left")
        .withColumn("period", period)
        .withColumn(
            "place",
            row_number().over(season_window.orderBy(desc("mentions"), "car_no")),
        )
        .filter("place <= coalesce(crowd, 1)")
        .withColumn("rank", dense_rank().over(period_window))
        .select(*_STINT_KEY, "period", "rank")
    )
