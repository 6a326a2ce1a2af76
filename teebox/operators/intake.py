"""Entry intake: validating submissions and normalising accepted entries."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teebox.functions.lookups import value_of
from teebox.functions.names import email_key, is_blank, match_key, person_key, strip_withdrawn, title_case
from teebox.functions.scores import parse_signed_int
from teebox.operators.common import null_safe_join, one_per_key
from teebox.rules import FEED_RULES, Rules

GOLFERS = [f"golfer{i}" for i in range(1, 7)]

# Rejection reasons in the order they are checked; the first failure wins.
FORM_REASONS = (
    "duplicate", "blank_pick", "blank_name", "blank_email", "blank_birdies",
    "not_in_field", "wrong_tier", "bad_birdies",
)


def distinct_submissions(submissions: DataFrame) -> DataFrame:
    """One row per submission_id; re-landed copies are identical rows."""
    return one_per_key(submissions, "submission_id")


def _picks() -> Column:
    return F.array(*[F.col(g) for g in GOLFERS])


def trimmed_birdies() -> Column:
    return F.regexp_replace(F.col("birdies"), r"^\s+|\s+$", "")


def form_checks(subs: DataFrame, field_lookup: DataFrame, rules: Rules = FEED_RULES) -> DataFrame:
    """Submissions with ``form_reason``: the first failing form or field rule, else null.

    Two equal picks within slots 1-3 or within 4-6 (null counting as '') are a
    duplicate; blanks are null or ''; picks are matched to the field by match
    key without a 'WITHDRAWN - ' marker; slots 1-3 must come from the top tier
    and slots 4-6 from the rest; birdies must be an optionally signed integer.
    """
    top = rules.picks // 2
    joined = subs.join(field_lookup, "tournament_id", "left")
    g = [F.coalesce(F.col(c), F.lit("")) for c in GOLFERS]
    dup_pairs = []
    for lo, hi in ((0, top), (top, rules.picks)):
        for i in range(lo, hi):
            for j in range(i + 1, hi):
                dup_pairs.append(g[i] == g[j])
    duplicate = F.lit(False)
    for cond in dup_pairs:
        duplicate = duplicate | cond
    # written out for each pick: Spark compiles these expressions, but not functions over arrays
    keys = [match_key(strip_withdrawn(F.col(c))) for c in GOLFERS]
    joined = joined.select("*", F.array(*[value_of(F.col("field_by_key"), k) for k in keys]).alias("_info"))
    info = [F.get("_info", F.lit(i)) for i in range(len(GOLFERS))]
    not_in_field = reduce(or_, [x.isNull() for x in info])
    wrong_tier = reduce(or_, [F.coalesce(x["top"] == F.lit(i >= top), F.lit(False)) for i, x in enumerate(info)])
    birdies_int = parse_signed_int(trimmed_birdies())
    reason = (F.when(duplicate, "duplicate")
              .when(reduce(or_, [is_blank(F.col(c)) for c in GOLFERS]), "blank_pick")
              .when(is_blank(F.col("name")), "blank_name")
              .when(is_blank(F.col("email")), "blank_email")
              .when(is_blank(F.col("birdies")), "blank_birdies")
              .when(not_in_field, "not_in_field")
              .when(wrong_tier, "wrong_tier")
              .when(birdies_int.isNull(), "bad_birdies"))
    return joined.select(*subs.columns, reason.alias("form_reason"), F.col("_info")["rank"].alias("_ranks"),
                         birdies_int.alias("_birdies_int"))


def validate_submissions(submissions: DataFrame, field_lookup: DataFrame, rules: Rules = FEED_RULES) -> DataFrame:
    """(submission_id, tournament_id, reason) for every distinct submission; timing is not checked."""
    checked = form_checks(distinct_submissions(submissions), field_lookup, rules)
    return checked.select("submission_id", "tournament_id", F.col("form_reason").alias("reason"))


def reslot_picks(ranks: Column) -> Column:
    """Picks re-ordered by field rank ascending, unranked last, ties in slot order."""
    tagged = [F.struct(F.get(ranks, F.lit(i)).isNull().alias("unranked"), F.get(ranks, F.lit(i)).alias("rank"),
                       F.lit(i).alias("slot"), F.col(c).alias("player")) for i, c in enumerate(GOLFERS)]
    return F.sort_array(F.array(*tagged))["player"]


def entry_intake(submissions: DataFrame, field_lookup: DataFrame, tournaments: DataFrame,
                 rules: Rules = FEED_RULES, distinct: bool = True) -> DataFrame:
    """Accept or reject each distinct submission; normalise the accepted ones.

    'closed' (not strictly before go-live) is checked first, then the form
    rules. Accepted names are title-cased, birdies become an integer, picks are
    re-slotted by field rank and paid starts false. Rejected rows keep name and
    email as entered, with null picks, birdies and paid.
    """
    subs = distinct_submissions(submissions) if distinct else submissions
    checked = form_checks(subs, field_lookup, rules)
    live = checked.join(tournaments.select("tournament_id", "go_live"), "tournament_id", "left")
    on_time = F.coalesce(F.col("submitted_at") < F.col("go_live"), F.lit(False))
    reason = F.when(~on_time, F.lit("closed")).otherwise(F.col("form_reason"))
    staged = live.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    acc = F.col("accepted")
    return staged.select(
        "tournament_id",
        F.col("submission_id").alias("entry_id"),
        "submitted_at", "accepted", "reason",
        F.when(acc, title_case(F.col("name"))).otherwise(F.col("name")).alias("name"),
        "email",
        F.when(acc, reslot_picks(F.col("_ranks"))).alias("picks"),
        F.when(acc, F.col("_birdies_int")).cast("int").alias("birdies"),
        F.when(acc, F.lit(False)).alias("paid"),
    )


def accepted_entries(intake: DataFrame) -> DataFrame:
    """Accepted rows of the intake, the entries that pools score."""
    return intake.where("accepted").select("tournament_id", "entry_id", "submitted_at", "name", "email", "picks",
                                           "birdies", "paid")


def entry_picks_long(entries: DataFrame) -> DataFrame:
    """One row per entry and slot of its re-slotted picks, with the pick's match key."""
    exploded = entries.select("tournament_id", "entry_id", F.posexplode("picks").alias("_pos", "player"))
    return exploded.select("tournament_id", "entry_id", (F.col("_pos") + 1).cast("int").alias("slot"),
                           "player", match_key(F.col("player")).alias("key"))


def validate_pick_sets(submissions: DataFrame) -> DataFrame:
    """The page site's check: drop blanks, reject repeats across all slots, require six picks."""
    subs = distinct_submissions(submissions)
    kept = F.filter(_picks(), lambda p: ~is_blank(p))
    reason = (F.when(F.size(F.array_distinct(kept)) < F.size(kept), "duplicate_pick")
              .when(F.size(kept) < 6, "wrong_count"))
    return subs.select("submission_id", "tournament_id", kept.alias("kept"), reason.alias("reason"))


def entry_window(submissions: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Each submission's margin before its tournament's go-live (negative when late)."""
    subs = distinct_submissions(submissions).select("submission_id", "tournament_id", "submitted_at")
    joined = subs.join(tournaments.select("tournament_id", "go_live"), "tournament_id")
    micros = F.unix_micros("go_live") - F.unix_micros("submitted_at")
    return joined.select(
        "submission_id", "tournament_id", "submitted_at", "go_live",
        (F.col("submitted_at") < F.col("go_live")).alias("on_time"),
        F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("seconds_before"),
    )


def one_entry_per_person(entries: DataFrame) -> DataFrame:
    """Flag all but each person's earliest accepted entry in a pool; person = (name, email) trimmed, lower-cased."""
    person = [F.lower(F.trim(F.col("name"))).alias("_pn"), F.lower(F.trim(F.col("email"))).alias("_pe")]
    keyed = entries.select("tournament_id", "entry_id", "submitted_at", *person)
    first = keyed.groupBy("tournament_id", "_pn", "_pe").agg(
        F.min(F.struct("submitted_at", "entry_id")).alias("_first"))
    joined = null_safe_join(keyed, first, ["tournament_id", "_pn", "_pe"])
    return joined.select("tournament_id", "entry_id",
                         (F.col("entry_id") == F.col("_first.entry_id")).alias("kept"),
                         F.col("_first.entry_id").alias("first_entry_id"))


def duplicate_submissions(submissions: DataFrame) -> DataFrame:
    """Submission ids landed more than once, with whether all copies are identical (nulls equal)."""
    grouped = submissions.groupBy("submission_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("tournament_id").alias("tournament_id"),
        F.countDistinct(F.to_json(F.struct(*[F.col(c) for c in submissions.columns]))).alias("_variants"),
    )
    return grouped.where("copies > 1").select(
        "submission_id", "tournament_id", "copies", (F.col("_variants") == 1).alias("identical"))


__all__ = [
    "FORM_REASONS", "accepted_entries", "distinct_submissions", "duplicate_submissions", "email_key",
    "entry_intake", "entry_picks_long", "entry_window", "form_checks", "one_entry_per_person", "person_key",
    "reslot_picks", "validate_pick_sets", "validate_submissions",
]
