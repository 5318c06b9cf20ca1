"""Reports over deals: one list from several sources, activity per industry, and how well the name match does."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealrank.functions.dates import parse_date_text
from dealrank.functions.numeric import non_finite_to_null
from dealrank.functions.text import fuzzy_key, strip
from dealrank.operators.cleaning import union_by_name
from dealrank.operators.matching import company_deals, first_deal_per_company

#: Columns of a merged deal list that are copied as text.
COPIED = ("acquirer", "stake", "deal_status", "target_country", "description", "comment")
POSITION = ("source", "src_file", "src_row")


def _amount(text: str) -> Column:
    """A text as a finite number, or NULL where it is none."""
    plain = F.when(F.trim(text).rlike(r"^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$"), F.trim(text))
    return non_finite_to_null(plain.cast("double"))


def _listed(df: DataFrame, source: str, amount: Column) -> DataFrame:
    copied = [F.col(c).cast("string").alias(c) for c in COPIED if c in df.columns]
    texts = {c: F.col(c) if c in df.columns else F.lit(None).cast("string") for c in ("target_company", "announced_date", "completed_date")}
    df = df.withColumns(texts)
    return df.select(
        F.lit(source).alias("source"),
        "src_file",
        "src_row",
        strip("target_company").alias("target_company"),
        parse_date_text("announced_date").alias("announced"),
        parse_date_text("completed_date").alias("completed"),
        amount.alias("deal_value_mnok"),
        *copied,
    )


def merged_deal_list(deals: DataFrame, inbox: DataFrame) -> DataFrame:
    """All rows of the deal list and of the combined inbox, with a mark on deals that an earlier row lists already.

    Two rows list the same deal when target and acquirer agree (ignoring case
    and outer white space) and so do both dates; a missing value equals a
    missing value.  A row without a target or without any date is never a
    repeat.  Rows of the deal list come before those of the inbox, then file
    and row decide.  The first row of each deal is found by a minimum and
    joined back by its position, so a deal listed very often stays spread out.
    """
    value = _amount("deal_value_nokm") if "deal_value_nokm" in inbox.columns else F.lit(None).cast("double")
    both = union_by_name([_listed(deals, "deals", F.col("deal_value_mnok")), _listed(inbox, "inbox", value)])
    absent = {c: F.lit(None).cast("string") for c in COPIED if c not in both.columns}
    both = both.withColumns(absent) if absent else both

    comparable = (F.col("target_company") != "") & F.coalesce("announced", "completed").isNotNull()
    same = [F.lower("target_company").alias("target"), F.lower(strip("acquirer")).alias("buyer"), "announced", "completed"]
    first = both.where(comparable).groupBy(*same).agg(F.min(F.struct(*POSITION)).alias("first"))
    first = first.select("first.*", F.lit(True).alias("is_first")).distinct()
    marked = both.join(first, list(POSITION), "left")
    is_repeat = F.coalesce(comparable, F.lit(False)) & F.col("is_first").isNull()
    columns = [*POSITION, "target_company", "announced", "completed", "acquirer", "deal_value_mnok", *COPIED[1:]]
    return marked.select(*columns, is_repeat.alias("is_repeat"))


def industry(nace: str = "nace") -> Column:
    """The two-digit division at the start of an industry code, or NULL."""
    return F.when(strip(nace).rlike("^[0-9]{2}"), F.substring(strip(nace), 1, 2))


def industry_deal_report(master: DataFrame, deals_matched: DataFrame, deals: DataFrame) -> DataFrame:
    """Deal activity per industry and year, over deals attached to companies.

    A deal listed by several files (same company, date and acquirer) counts
    once, as its first row gives it.  Companies without a usable industry code
    form a group of their own.
    """
    details = deals.groupBy("src_file", "src_row").agg(F.first(F.struct("acquirer", "deal_value_mnok")).alias("d"))
    found = deals_matched.join(details, ["src_file", "src_row"]).select("orgnr", "deal_date", "deal_year", "src_file", "src_row", "d.*")
    row = F.struct("src_file", "src_row", "deal_year", non_finite_to_null("deal_value_mnok").alias("amount"))
    found = found.groupBy("orgnr", "deal_date", "acquirer").agg(F.min(row).alias("row")).select("orgnr", "acquirer", "row.deal_year", "row.amount")

    companies = master.select("orgnr", industry().alias("industry"))
    found = found.join(companies, "orgnr")
    sizes = companies.groupBy(F.col("industry").alias("of")).agg(F.count("*").alias("n_companies"))
    totals = found.groupBy("industry", "deal_year").agg(
        F.countDistinct("orgnr").alias("n_targets"),
        F.count("*").alias("n_deals"),
        F.sum("amount").alias("total_value_mnok"),
        F.median("amount").alias("median_value_mnok"),
    )
    buyers = found.where("acquirer IS NOT NULL").groupBy("industry", "deal_year", "acquirer").agg(F.count("*").alias("n"))
    buyers = buyers.groupBy(F.col("industry").alias("in"), F.col("deal_year").alias("at")).agg(F.min(F.struct(-F.col("n"), "acquirer")).alias("top"))
    out = totals.join(sizes, F.col("industry").eqNullSafe(F.col("of")))
    out = out.join(buyers, F.col("industry").eqNullSafe(F.col("in")) & (F.col("deal_year") == F.col("at")), "left")
    return out.select(
        "industry",
        "deal_year",
        "n_companies",
        "n_targets",
        (F.col("n_targets") / F.col("n_companies")).alias("target_share"),
        "n_deals",
        "total_value_mnok",
        "median_value_mnok",
        F.col("top.acquirer").alias("top_acquirer"),
    )


def match_quality_report(dated_deals: DataFrame, deals_matched: DataFrame, reviews: DataFrame, cutoffs: range = range(90, 101)) -> DataFrame:
    """Precision and recall of the name match on deals that people have reviewed, one row per score cutoff.

    The latest review of a deal decides which company is right; one without a
    company says that none is.  A ratio without a denominator is 0.
    """
    key = ["src_file", "src_row"]
    truth = reviews.groupBy(*key).agg(F.max(F.struct("reviewed_at", "review_id", "orgnr")).alias("review"))
    truth = truth.select(*key, F.col("review.orgnr").alias("truth")).join(dated_deals.select(*key), key, "left_semi")
    matches = deals_matched.select(*key, "orgnr", "score").dropDuplicates(key)
    judged = truth.join(matches, key, "left")
    right = F.col("orgnr") == F.col("truth")
    counted = []
    for cutoff in cutoffs:
        hit = F.col("score") >= cutoff
        counted.append(F.struct(F.lit(cutoff).alias("cutoff"), F.count_if(hit).alias("n_matched"), F.count_if(hit & right).alias("n_correct")))
    totals = judged.agg(F.count("*").alias("n_reviewed"), F.count("truth").alias("n_linked"), F.array(*counted).alias("at"))
    return totals.select("n_reviewed", "n_linked", F.inline("at")).select(
        "cutoff",
        "n_reviewed",
        "n_linked",
        "n_matched",
        "n_correct",
        *[F.coalesce(F.try_divide("n_correct", of), F.lit(0.0)).alias(name) for name, of in (("precision", "n_matched"), ("recall", "n_linked"))],
    )


def deal_label_trace(deals: DataFrame, matches: DataFrame, years: list[int]) -> DataFrame:
    """Every deal with its ``outcome``: ``labelled``, or the first step of the training set that left it out.

    The steps, in order: ``undated``; ``empty_key``, ``ambiguous`` and
    ``no_match`` for a target without a company of its own; ``repeat`` and
    ``not_first`` for a company whose first listed deal is another row, of the
    same date or of another; ``no_year`` where the accounts (``years``) lack
    the year before the deal.  Copies of one row share its outcome.

    ``deals`` are all parsed deals, ``matches`` the written best matches.
    """
    dated = F.col("deal_date").isNotNull()
    first = first_deal_per_company(company_deals(deals.where(dated), matches)).select(
        "orgnr", F.struct("src_file", "src_row").alias("first_row"), F.col("deal_date").alias("first_date")
    )
    links = matches.select("target_company", "orgnr", "ambiguous")
    traced = deals.withColumn("target_company", F.when(dated, F.col("target_company"))).join(links, "target_company", "left").join(first, "orgnr", "left")
    label_year = F.col("deal_year") - 1
    outcome = (
        F.when(~dated, "undated")
        .when(F.coalesce(fuzzy_key("target_company"), F.lit("")) == "", "empty_key")
        .when(F.col("ambiguous"), "ambiguous")
        .when(F.col("orgnr").isNull(), "no_match")
        .when(F.struct("src_file", "src_row") != F.col("first_row"), F.when(F.col("deal_date") == F.col("first_date"), "repeat").otherwise("not_first"))
        .when(~label_year.isin(years), "no_year")
        .otherwise("labelled")
    )
    return traced.withColumn("outcome", outcome).select(
        "src_file", "src_row", "outcome", "deal_year", "orgnr", F.when(F.col("outcome") == "labelled", label_year).cast("int").alias("label_year")
    )
