"""Entity resolution: registry lookups and fuzzy matching of deal targets to companies.

Two independent ways to link a deal to a legal entity:

* the **registry lookup** attaches an organisation number by exact equality
  of a cleaned name (``registry_key``), first registry row winning;
* the **fuzzy match** finds, for each distinct target, the company whose
  ``fuzzy_key`` has the highest weighted similarity of at least 90.  A key
  carried by several companies is *ambiguous*: the target stays unmatched.

Lookup tables are key-unique DataFrames built with ``min(struct(order, ...))``
aggregations (map-side partial aggregation, no task ever holds all rows of a
key), and every lookup is a join that Spark plans by size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealrank.functions.text import fuzzy_key, registry_key, strip
from dealrank.operators.similarity_join import approx_similarity_join, similarity_join_90


def one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates with distinct columns into a single row (a union, then max)."""
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    cols = [c for f in frames for c in f.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


# --- registry lookup -------------------------------------------------------------------------


def registry_name_keys(registry: DataFrame) -> DataFrame:
    """Every registry row with its exact-lookup key."""
    return registry.select("orgnr", "row_no", "name", registry_key("name").alias("name_key"))


def registry_name_index(registry: DataFrame) -> DataFrame:
    """Cleaned name -> orgnr of the first registry row with that key, and how many rows share it."""
    keyed = registry_name_keys(registry).where(F.col("name_key") != "")
    return keyed.groupBy("name_key").agg(
        F.min(F.struct("row_no", "orgnr")).getField("orgnr").alias("orgnr"),
        F.count(F.lit(1)).alias("n_entities"),
    )


def normalize_headers(df: DataFrame) -> DataFrame:
    """Lower-case and trim every column name; fail on a collision."""
    names = [c.strip().lower() for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalising: {df.columns}")
    return df.toDF(*names)


def drop_unnamed_columns(df: DataFrame, prefix: str = "unnamed") -> DataFrame:
    """Remove columns whose header was blank in the source (named ``<prefix>...``)."""
    return df.drop(*[c for c in df.columns if c.lower().startswith(prefix)])


def require_columns(df: DataFrame, *columns: str) -> None:
    """Raise, listing the available columns, when a required column is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing column(s) {missing}; available columns: {df.columns}")


def attach_registry_orgnr(deals: DataFrame, registry: DataFrame, name_col: str = "target_company") -> DataFrame:
    """Every deal row plus ``orgnr`` (by exact cleaned-name match) and ``orgnr_match_found``.

    No deal is dropped and repeated rows stay.  The index is key-unique, so
    the left join never multiplies deals; Spark broadcasts it only when its
    measured size allows.
    """
    deals = normalize_headers(deals)
    require_columns(deals, name_col)
    index = registry_name_index(registry).select(F.col("name_key").alias("_key"), F.col("orgnr").alias("_orgnr"))
    if "orgnr" in deals.columns:
        deals = deals.drop("orgnr")
    keyed = deals.withColumn("_key", registry_key(name_col))
    joined = keyed.join(index, "_key", "left")
    return joined.select(
        *deals.columns,
        F.col("_orgnr").alias("orgnr"),
        F.col("_orgnr").isNotNull().alias("orgnr_match_found"),
    )


def registry_match_report(deals: DataFrame, registry: DataFrame, name_col: str = "target_company") -> DataFrame:
    """One row: how many deals and distinct cleaned target names found a registry orgnr.

    ``n_keys_shared`` counts matched names that several registry entities
    clean to (the first registry row won for them).  One left join of the
    deal keys to the key-unique index, then one aggregate.
    """
    index = registry_name_index(registry).select(F.col("name_key").alias("_key"), "n_entities")
    keyed = deals.select(registry_key(name_col).alias("_key"))
    joined = keyed.join(index, "_key", "left")
    matched = F.col("n_entities").isNotNull()
    agg = joined.agg(
        F.count(F.lit(1)).alias("n_deals"),
        F.count(F.when(matched, 1)).alias("n_deals_matched"),
        F.count_distinct(F.when(F.col("_key") != "", F.col("_key"))).alias("n_keys"),
        F.count_distinct(F.when(matched, F.col("_key"))).alias("n_keys_matched"),
        F.count_distinct(F.when(F.col("n_entities") >= 2, F.col("_key"))).alias("n_keys_shared"),
    )
    return agg.select(
        *[F.col(c).cast("long").alias(c) for c in ("n_deals", "n_deals_matched", "n_keys", "n_keys_matched", "n_keys_shared")],
        F.coalesce(F.try_divide(F.col("n_deals_matched"), F.col("n_deals")), F.lit(0.0)).cast("double").alias("match_share"),
    )


# --- fuzzy keys and targets -------------------------------------------------------------------


def fuzzy_name_keys(companies: DataFrame) -> DataFrame:
    """Every company row with its fuzzy key."""
    return companies.select("row_no", "company_name", fuzzy_key("company_name").alias("fuzzy_key"))


def company_keys(master: DataFrame) -> DataFrame:
    """Per non-empty company fuzzy key: the earliest company (row_no, orgnr, stripped name) and the count.

    ``master`` is the company master (one row per orgnr).
    """
    keyed = master.select(
        "orgnr", "row_no", strip("company_name").alias("company_name"), fuzzy_key("company_name").alias("company_key")
    ).where(F.col("company_key").isNotNull() & (F.col("company_key") != ""))
    return keyed.groupBy("company_key").agg(
        F.min(F.struct("row_no", "orgnr", "company_name")).alias("first"),
        F.count(F.lit(1)).alias("n_companies"),
    ).select(
        "company_key",
        F.col("first.row_no").alias("first_row_no"),
        F.col("first.orgnr").alias("first_orgnr"),
        F.col("first.company_name").alias("first_name"),
        "n_companies",
    )


def shared_company_keys(master: DataFrame) -> DataFrame:
    """Fuzzy keys carried by two or more companies, with their orgnrs in row order.

    The orgnr list is the output itself; it is collected only for keys already
    known to be shared.
    """
    keyed = master.select(
        "orgnr", "row_no", strip("company_name").alias("company_name"), fuzzy_key("company_name").alias("company_key")
    ).where(F.col("company_key").isNotNull() & (F.col("company_key") != ""))
    shared = company_keys(master).where(F.col("n_companies") >= 2).select("company_key", "n_companies", "first_name")
    members = keyed.join(shared.select("company_key"), "company_key").groupBy("company_key").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("row_no", "orgnr"))), lambda x: x["orgnr"]).alias("orgnrs")
    )
    return shared.join(members, "company_key").select("company_key", "n_companies", "orgnrs", "first_name")


def deal_targets(dated_deals: DataFrame) -> DataFrame:
    """Distinct stripped non-NULL targets of dated deals with their fuzzy key (empty keys kept)."""
    return (
        dated_deals.where(F.col("target_company").isNotNull())
        .select("target_company")
        .distinct()
        .withColumn("target_key", fuzzy_key("target_company"))
    )


def distinct_targets(dated_deals: DataFrame) -> DataFrame:
    """Distinct stripped non-NULL targets with their number of dated deals and first deal in file order."""
    return (
        dated_deals.where(F.col("target_company").isNotNull())
        .groupBy("target_company")
        .agg(F.count(F.lit(1)).alias("n_deals"), F.min(F.struct("src_file", "src_row")).alias("first"))
        .select(
            "target_company",
            "n_deals",
            F.col("first.src_file").alias("first_src_file"),
            F.col("first.src_row").alias("first_src_row"),
        )
    )


# --- fuzzy matching ---------------------------------------------------------------------------


def exact_name_match(dated_deals: DataFrame, master: DataFrame) -> DataFrame:
    """Targets whose fuzzy key equals a company key: the cheap first pass (always score 100)."""
    targets = deal_targets(dated_deals).where(F.col("target_key") != "")
    keys = company_keys(master)
    joined = targets.join(keys, targets.target_key == keys.company_key)
    ambiguous = F.col("n_companies") >= 2
    return joined.select(
        "target_company",
        "company_key",
        F.when(~ambiguous, F.col("first_orgnr")).alias("orgnr"),
        ambiguous.alias("ambiguous"),
    )


def name_similarity_join(dated_deals: DataFrame, master: DataFrame) -> DataFrame:
    """Every (target, company key) pair whose weighted similarity reaches 90, with the rule that fired."""
    targets = deal_targets(dated_deals).where(F.col("target_key") != "")
    keys = company_keys(master)
    pairs = similarity_join_90(
        targets.select(F.col("target_key").alias("k")).distinct(), keys.select(F.col("company_key").alias("k"))
    )
    return targets.join(pairs, targets.target_key == pairs.lkey).select(
        "target_company", F.col("rkey").alias("company_key"), "score", "rule"
    )


def best_matches(pairs: DataFrame, keys: DataFrame) -> DataFrame:
    """Per target: the highest score, ties to the key whose earliest company comes first.

    ``pairs``: (target_company, company_key, score); ``keys``: ``company_keys``.
    A ``min(struct)`` aggregation keeps one candidate per target with map-side
    partial aggregation, so a target with very many candidates is reduced
    before the shuffle.
    """
    ranked = pairs.join(keys, "company_key")
    best = ranked.groupBy("target_company").agg(
        F.min(F.struct((-F.col("score")).alias("neg"), "first_row_no", "company_key")).alias("b")
    ).select("target_company", F.col("b.company_key").alias("company_key"), (-F.col("b.neg")).alias("score"))
    out = best.join(keys, "company_key")
    ambiguous = F.col("n_companies") >= 2
    return out.select(
        "target_company",
        "company_key",
        "score",
        F.when(~ambiguous, F.col("first_orgnr")).alias("orgnr"),
        F.col("first_name").alias("company_name"),
        ambiguous.alias("ambiguous"),
    )


def fuzzy_best_match(dated_deals: DataFrame, master: DataFrame) -> DataFrame:
    """Each distinct target's best company key at similarity >= 90, flagging shared keys."""
    pairs = name_similarity_join(dated_deals, master)
    return best_matches(pairs, company_keys(master))


def approx_fuzzy_match(dated_deals: DataFrame, master: DataFrame, cutoff: float = 90.0) -> DataFrame:
    """Best match per target from the cheaper probe blocking; may miss a small share of matches.

    With ``cutoff`` below 90 the full weighted ratio, partial scorers
    included, decides the score.
    """
    targets = deal_targets(dated_deals).where(F.col("target_key") != "")
    keys = company_keys(master)
    pairs = approx_similarity_join(
        targets.select(F.col("target_key").alias("k")).distinct(),
        keys.select(F.col("company_key").alias("k")),
        cutoff,
    )
    named = targets.join(pairs, targets.target_key == pairs.lkey).select(
        "target_company", F.col("rkey").alias("company_key"), "score"
    )
    return best_matches(named, keys)


def company_deals(dated_deals: DataFrame, matches: DataFrame) -> DataFrame:
    """Each dated deal whose target has an unambiguous best match, with the matched company."""
    unique = matches.where(~F.col("ambiguous")).select("target_company", "orgnr", "company_name", "score")
    return dated_deals.join(unique, "target_company").select(
        "orgnr", "company_name", "src_file", "src_row", "target_company", "deal_date", "deal_year", "score"
    )


def unmatched_targets(dated_deals: DataFrame, matches: DataFrame) -> DataFrame:
    """Targets with no company deal, with the reason (empty_key, ambiguous, no_match) and deal count."""
    per_target = dated_deals.groupBy("target_company").agg(F.count(F.lit(1)).alias("n_deals"))
    joined = per_target.join(
        matches.select("target_company", F.col("ambiguous").alias("_amb")), "target_company", "left"
    )
    key = fuzzy_key("target_company")
    reason = (
        F.when(F.col("target_company").isNull() | (key == ""), F.lit("empty_key"))
        .when(F.col("_amb"), F.lit("ambiguous"))
        .otherwise(F.lit("no_match"))
    )
    unmatched = joined.where(F.col("_amb").isNull() | F.col("_amb"))
    return unmatched.select("target_company", reason.alias("reason"), "n_deals")


def match_rate_report(dated_deals: DataFrame, matches: DataFrame, deals_matched: DataFrame) -> DataFrame:
    """One row: dated deals, distinct targets, targets matched / ambiguous, matched deals and companies."""
    d = dated_deals.agg(
        F.count(F.lit(1)).alias("dated_deals"), F.count_distinct("target_company").alias("distinct_targets")
    )
    m = matches.agg(
        F.count(F.lit(1)).alias("targets_matched"),
        F.coalesce(F.sum(F.col("ambiguous").cast("long")), F.lit(0)).alias("targets_ambiguous"),
    )
    c = deals_matched.agg(
        F.count(F.lit(1)).alias("matched_deals"), F.count_distinct("orgnr").alias("matched_companies")
    )
    one = one_row(d, m, c)
    return one.select(
        *[F.col(x).cast("long").alias(x) for x in ("dated_deals", "distinct_targets", "targets_matched",
                                                   "targets_ambiguous", "matched_deals", "matched_companies")],
        F.coalesce(F.try_divide(F.col("matched_deals"), F.col("dated_deals")), F.lit(0.0)).cast("double").alias("match_share"),
    )


def first_deal_per_company(deals_matched: DataFrame) -> DataFrame:
    """Per company: its first deal in (src_file, src_row) order, and its number of deals."""
    return deals_matched.groupBy("orgnr").agg(
        F.min(F.struct("src_file", "src_row", "deal_date", "deal_year")).alias("f"),
        F.count(F.lit(1)).alias("n_deals"),
    ).select("orgnr", "f.src_file", "f.src_row", "f.deal_date", "f.deal_year", "n_deals")


def earliest_deal_per_company(deals_matched: DataFrame) -> DataFrame:
    """Per company: its earliest dated deal (ties by file order), and whether it differs from the first."""
    agg = deals_matched.groupBy("orgnr").agg(
        F.min(F.struct("deal_date", "src_file", "src_row", "deal_year")).alias("e"),
        F.min(F.struct("src_file", "src_row")).alias("f"),
        F.count(F.lit(1)).alias("n_deals"),
    )
    differs = (F.col("e.src_file") != F.col("f.src_file")) | (F.col("e.src_row") != F.col("f.src_row"))
    return agg.select(
        "orgnr", "e.src_file", "e.src_row", "e.deal_date", "e.deal_year", "n_deals", differs.alias("differs_from_first")
    )
