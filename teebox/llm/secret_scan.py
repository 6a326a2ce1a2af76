"""Secrets in documents, told apart by how many owners hold the same value.

Candidates come from patterns. Each value is hashed and counted over the whole
corpus by distinct repositories and owners: a value that several owners hold is an
example that people copy, one that a single owner holds looks live. Everything runs
as DataFrame expressions, so texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from teebox.llm.columns import unused
from teebox.staging import staged

#: Pattern and fewest characters of each kind; group 2 of an assignment is its value.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]+"
HEX = "[0-9a-f]{32,}"
#: A run of 20 characters or more with a digit, a capital and a small letter, as generated keys have.
KEY = ("(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])"
       "[A-Za-z0-9+/_-]{20,}+")
KINDS = [("assign", ASSIGN, 8), ("access", ACCESS, 16), ("hex", HEX, 32), ("key", KEY, 20)]
#: Kinds that count wherever they occur; the others only with a value that one owner holds.
ALWAYS = ["assign", "access", "hex"]
#: Owners from which on a value counts as a copied example.
EXAMPLE_OWNERS = 3


def _candidates(text: Column) -> Column:
    """For each kind that matches: its order, the matches, and the lengths of the text between them."""
    kinds = [F.struct(F.lit(k).alias("order"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                      F.transform(F.split(text, pattern, -1), F.length).alias("gaps"))
             for k, (_, pattern, _) in enumerate(KINDS)]
    return F.filter(F.array(*kinds), lambda kind: F.size(kind["found"]) > 0)


def _name(order: Column) -> Column:
    return F.element_at(F.array(*[F.lit(name) for name, _, _ in KINDS]), order + 1)


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repo_col: str = "doc_id",
                 owner_col: str = "source", example_owners: int = EXAMPLE_OWNERS) -> tuple[DataFrame, DataFrame]:
    """All documents as (id, text_hash), and their secrets.

    The secrets have id, text_hash, kind, start, end (code points, end exclusive),
    repos and owners that hold the value, and ``example``. Null texts have none. A
    null repository or owner counts as one of its own. Rows that repeat an id and a
    text get one set of spans.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    scanned = staged(docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"),
                                 F.col(repo_col).alias("repo"), F.col(owner_col).alias("owner"),
                                 _candidates(text).alias("kinds")), "secret-candidates")
    keys = ["id", "text_hash"]
    matches = scanned.where(F.size("kinds") > 0).select(*keys, "repo", "owner", F.inline("kinds")).select(
        *keys, "repo", "owner", "order", "gaps", F.posexplode("found").alias("nth", "match"))
    # a match starts after all text and matches before it
    before = Window.partitionBy(*keys, "repo", "owner", "order").orderBy("nth")
    length = F.length("match")
    value = F.when(F.col("order") == 0, F.regexp_extract("match", ASSIGN, 2)).otherwise(F.col("match"))
    placed = matches.dropDuplicates([*keys, "repo", "owner", "order", "nth"]).select(
        *keys, "repo", "owner", "order", length.alias("length"), value.alias("value"),
        F.sum(F.element_at("gaps", F.col("nth") + 1) + length).over(before).alias("end"))
    least = F.element_at(F.array(*[F.lit(n) for _, _, n in KINDS]), F.col("order") + 1)
    spans = staged(placed.where(F.length("value") >= least).select(
        *keys, "repo", "owner", "order", (F.col("end") - F.col("length")).alias("start"), "end",
        F.sha2("value", 256).alias("value_hash")), "secret-places")
    # distinct in three steps, each combined before its shuffle, so that a very common value stays cheap
    held = (spans.groupBy("value_hash", "owner", "repo").agg(F.lit(1).alias("one"))
            .groupBy("value_hash", "owner").agg(F.count("one").alias("repos"))
            .groupBy("value_hash").agg(F.sum("repos").alias("repos"), F.count(F.lit(1)).alias("owners")))
    told = spans.join(held, "value_hash").select(
        *keys, "order", _name(F.col("order")).alias("kind"), F.col("start").cast("int"), F.col("end").cast("int"),
        "repos", "owners", (F.col("owners") >= example_owners).alias("example"))
    told = told.where(F.col("kind").isin(ALWAYS) | ~F.col("example"))
    return scanned.select(*keys), told


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repo_col: str = "doc_id",
                  owner_col: str = "source") -> DataFrame:
    """One row per document: counts and digests of its secrets, and how many look live or are copied examples.

    ``spans`` lists kind:start:end by start, then kind; ``base_sha256`` is the digest
    of that list without the kinds that ownership adds. Documents without secrets
    have zeros and the digest of an empty list.
    """
    documents, found = secret_spans(docs, id_col, text_col, repo_col, owner_col)
    count = lambda condition: F.count(F.when(condition, 1))
    per_doc = found.distinct().groupBy("id", "text_hash").agg(
        *[count(F.col("kind") == kind).alias(f"n_{kind}") for kind in ALWAYS],
        count(~F.col("example")).alias("n_live"), count(F.col("example")).alias("n_example"),
        F.sort_array(F.collect_list(F.struct("start", "order", "end", "kind"))).alias("listed"))
    joined = documents.join(per_doc.toDF("_id", "_hash", *per_doc.columns[2:]),
                            F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
    base = _listed(F.filter("listed", lambda s: s["kind"].isin(ALWAYS)))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return joined.select(F.col("id").alias(id_col), zero("n_assign"), zero("n_access"), zero("n_hex"),
                         F.sha2(F.coalesce(base, F.lit("")), 256).alias("base_sha256"),
                         F.coalesce(_listed(F.col("listed")), F.lit("")).alias("spans"), zero("n_live"), zero("n_example"))


def mask_live_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repo_col: str = "doc_id",
                      owner_col: str = "source", mask: str = "[secret]") -> DataFrame:
    """The documents with each secret that looks live replaced by ``mask``; copied examples stay as they are."""
    _, found = secret_spans(docs, id_col, text_col, repo_col, owner_col)
    id_, hash_, spans = unused(docs, "_id", "_hash", "_spans")
    live = staged(found.where(~F.col("example")).groupBy("id", "text_hash").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")).toDF(id_, hash_, spans), "live-secrets")
    # text up to each span that starts after the one before it ends, then the mask; overlapping spans share one
    text = F.col(text_col)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def put(done: Column, span: Column) -> Column:
        apart = span["start"] >= done["at"]
        part = F.concat(F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(mask))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(apart, F.concat(done["parts"], F.array(part))).otherwise(done["parts"]).alias("parts"))

    masked = F.aggregate(spans, start, put, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))
    same = F.col(id_col).eqNullSafe(F.col(id_)) & (F.xxhash64(text) == F.col(hash_))
    return docs.join(live, same, "left").withColumn(
        text_col, F.when(F.col(spans).isNull(), text).otherwise(masked)).select(*docs.columns)
