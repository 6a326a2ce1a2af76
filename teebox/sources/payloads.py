"""JSON payloads (leaderboard feed and entry lists) parsed with declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teebox.functions.times import parse_feed_time

# Fields of one leaderboard element and of one listed player. Text is read as a
# variant, which still knows whether the payload held text, a number or something else.
FEED_ELEMENT = (
    "position INT, player_id BIGINT, first_name VARIANT, last_name VARIANT, country VARIANT, holes_played INT, "
    "current_round INT, status VARIANT, strokes INT, updated VARIANT, prize_money VARIANT, ranking_points VARIANT, "
    "total_to_par VARIANT"
)
ROSTER_ELEMENT = "player_id BIGINT, first_name VARIANT, last_name VARIANT, country VARIANT"

FEED_COLUMNS = [
    "position", "player_id", "first_name", "last_name", "country", "holes_played", "current_round",
    "status", "strokes", "updated", "prize_money", "ranking_points", "total_to_par",
]


def _text(value: Column) -> Column:
    """A JSON text as it is; null for any other JSON value."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _text_or_number(value: Column) -> Column:
    """A JSON text as it is, a JSON number as its decimal text; null for any other JSON value."""
    return F.when(F.schema_of_variant(value).rlike("^(STRING|BIGINT|DECIMAL|DOUBLE)"), value.cast("string"))


def _document(body: Column) -> Column:
    """The body inside an outer document whose last field is only reached when nothing but white space follows the body."""
    return F.concat(F.lit('{"payload":'), body, F.lit(',"complete":true}'))


def _results(document: Column, fields: str) -> Column:
    """The payload's ``results``, null unless the whole body is one valid JSON document.

    The filter names the parsed document, so that it is parsed once for both fields.
    """
    outer = F.from_json(document, f"payload STRUCT<results: STRUCT<{fields}>>, complete BOOLEAN", {"allowSingleQuotes": "false"})
    return F.get(F.filter(F.array(outer), lambda o: o["complete"]), F.lit(0))["payload"]["results"]


def _unusual(json: Column, element: str) -> Column:
    """Whether a text field may hold something else in ``json``, or an escaped field name could hide that.

    Only colons before something other than a text or null are looked at closely. White space before a colon counts as unusual.
    """
    if "VARIANT" not in element:
        return F.lit(False)
    texts = [field.split()[0] for field in element.split(", ") if field.endswith("VARIANT") and not field.startswith("total_to_par")]
    after = "|".join([*[f'(?<="{name}":)' for name in texts], r"(?<=\s:)",
                      r'(?<="total_to_par":)(?!\s*+(?:0|-?[1-9][0-9]{0,17})\s*+[,}])'])
    return json.rlike(rf':(?=\s*+[^"n])(?:{after})') | (json.contains("\\u") & json.rlike(r'\\u[^"]*+"\s*+:'))


def _elements(array: Column, element: str) -> Column:
    """Array elements, each parsed on its own: one that isn't an object has only null fields.

    Variants are slow to read, so only elements that need them are read with them:
    those in which a text field holds something else.
    """
    kinds = dict(field.split() for field in element.split(", "))
    plain = element.replace("VARIANT", "STRING")

    def typed(e: Column) -> Column:
        fields = []
        for name, kind in kinds.items():
            value = e[name]
            if kind == "VARIANT":
                value = _text_or_number(value) if name == "total_to_par" else _text(value)
            fields.append(value.alias(name))
        return F.struct(*fields)

    def parsed(e: Column) -> Column:
        slowly = F.get(F.transform(F.array(F.from_json(e, element)), typed), F.lit(0))
        return F.when(_unusual(e, element), slowly).otherwise(F.from_json(e, plain))

    return F.transform(F.transform(array, lambda e: F.when(e.startswith("{"), e)), parsed)


def _leaderboard(document: Column) -> Column:
    return _results(document, "leaderboard: ARRAY<STRING>")["leaderboard"]


def _leaderboard_elements(body: Column, element: str) -> Column:
    """The typed leaderboard elements of a payload with the fields of ``element``, null when it is unusable.

    Nearly all payloads hold only objects with the expected kinds of fields and are
    read in one pass; the elements of others are parsed one by one.
    """
    plain = element.replace("VARIANT", "STRING")

    def read(document: Column) -> Column:
        at_once = _results(document, f"leaderboard: ARRAY<STRUCT<{plain}>>")["leaderboard"]
        return F.coalesce(F.when(~_unusual(document, element), at_once), _elements(_leaderboard(document), element))

    return F.get(F.transform(F.array(_document(body)), read), F.lit(0))


def parse_feed(snapshots: DataFrame) -> DataFrame:
    """Snapshots with ``leaderboard`` (null when the payload is unusable) and ``usable``.

    Usable means valid JSON with an array at results.leaderboard. Each element
    field is read by name; a missing field or a wrong type gives null.
    """
    board = _leaderboard(_document(F.col("body")))
    return snapshots.select(
        *[c for c in snapshots.columns if c != "body"],
        _elements(board, FEED_ELEMENT).alias("leaderboard"),
        board.isNotNull().alias("usable"),
    )


def distinct_payloads(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot_id: re-landed copies of a payload are identical rows."""
    return snapshots.dropDuplicates(["snapshot_id"])


def read_feed_payloads(snapshots: DataFrame, columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """Typed feed rows of distinct payloads, one per leaderboard element of each usable one."""
    return feed_elements(distinct_payloads(snapshots), columns)


def feed_elements(snapshots: DataFrame, columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """Typed feed rows, one per leaderboard element of each usable payload, with the given fields of the elements.

    item_ord is the 1-based array position; updated becomes a UTC timestamp.
    Unusable payloads have no elements; a filter for them would parse every body again.
    """
    element = ", ".join(field for field in FEED_ELEMENT.split(", ") if field.split()[0] in columns)
    exploded = snapshots.select(
        "snapshot_id", "tournament_id", "fetched_at",
        F.posexplode(_leaderboard_elements(F.col("body"), element)).alias("_pos", "_el"),
    )
    return exploded.select(
        "snapshot_id",
        (F.col("_pos") + 1).cast("int").alias("item_ord"),
        "tournament_id", "fetched_at",
        *[
            (parse_feed_time(F.col("_el.updated")) if c == "updated" else F.col(f"_el.{c}")).alias(c)
            for c in columns
        ],
    )


def payloads_of_latest_rows(snapshots: DataFrame) -> DataFrame:
    """(snapshot_id): the payloads that hold a player's latest row, found by reading nothing but the player ids.

    A player's latest row is in the last payload that lists the player, so most payloads
    hold none once a later one has come. Copies of a payload name the same one, so their bodies
    need not be brought together.
    """
    listed = feed_elements(snapshots, ["player_id"]).where(F.col("player_id").isNotNull())
    return listed.groupBy("tournament_id", "player_id").agg(F.max("snapshot_id").alias("snapshot_id")).select("snapshot_id").distinct()


def unusable_feed_counts(snapshots: DataFrame) -> DataFrame:
    """Distinct unusable payloads per tournament: (tournament_id, unusable)."""
    parsed = parse_feed(distinct_payloads(snapshots))
    return parsed.groupBy("tournament_id").agg(F.count_if(~F.col("usable")).alias("unusable"))


def parse_entry_lists(payloads: DataFrame) -> DataFrame:
    """Entry-list payloads with ``entry_list`` (null when unusable) and tournament details."""
    results = _results(_document(F.col("body")), "tournament: STRUCT<name: VARIANT, course: VARIANT>, entry_list: ARRAY<STRING>")
    listed = results["entry_list"]
    return payloads.select(
        *[c for c in payloads.columns if c != "body"],
        _elements(listed, ROSTER_ELEMENT).alias("entry_list"),
        listed.isNotNull().alias("usable"),
        _text(results["tournament"]["name"]).alias("tournament_name"),
        _text(results["tournament"]["course"]).alias("course"),
    )


def read_entry_list_payloads(payloads: DataFrame) -> DataFrame:
    """One row per listed player of every usable entry-list payload."""
    parsed = parse_entry_lists(payloads.dropDuplicates(["payload_id"])).where("usable")
    exploded = parsed.select(
        "payload_id", "tournament_id", "fetched_at", "tournament_name", "course",
        F.posexplode("entry_list").alias("_pos", "_el"),
    )
    return exploded.select(
        "payload_id",
        (F.col("_pos") + 1).cast("int").alias("item_ord"),
        "tournament_id", "fetched_at",
        F.col("_el.player_id").alias("player_id"),
        F.col("_el.first_name").alias("first_name"),
        F.col("_el.last_name").alias("last_name"),
        F.col("_el.country").alias("country"),
        "tournament_name", "course",
    )
