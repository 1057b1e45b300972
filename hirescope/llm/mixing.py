"""Document rates that mix a corpus to target shares of tokens per source and per domain.

The source of a document is known. Its domain (its language, say) is told from its text: a naive Bayes
classifier, fitted on a labelled table, gives every document a posterior probability per domain, from its
frequent words. The document's tokens count towards each domain in these proportions. Rates (how often to
use each document) are then fitted to both kinds of targets at once, by projected gradient descent on
weighted least squares:

    minimise  sum over sources and domains g of (total_g(rates) - target_g) ** 2 / share_g,   rates >= least_rate

Documents of one source with the same posterior get the same rate, so a step only reads one row for each
such group. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.llm.storage import saved

SEPARATORS = "[ \\t-\\r]+"
# A document has one source and memberships that add up to 1, so descent is stable for steps below 1.
STEP = 2 / 3


def words_of(text: Column) -> Column:
    """The lower-cased words of a text, without empty strings."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), lambda w: w != "")


def domain_names(labelled: DataFrame) -> list[str]:
    """All domains in name order."""
    return [row[0] for row in labelled.select("domain").where("domain is not null").distinct().orderBy("domain").collect()]


def domain_model(labelled: DataFrame, domains: list[str], rows: int = 4_000, vocabulary: int = 2_000) -> DataFrame:
    """(word, evidence): log probability of a word in each of `domains`, in their order.

    labelled has columns text and domain; rows without domain are ignored. The model is fitted on
    about `rows` distinct texts, the same number for each domain that has as many, chosen by a hash
    of the text. It keeps the `vocabulary` most used words.
    """
    labelled = labelled.where("domain is not null").withColumn("order", F.xxhash64("text"))
    # Each domain's share of its texts follows from their number, so that no large domain has to be sorted.
    sizes = labelled.groupBy("domain").agg(F.approx_count_distinct("order", 0.02)).collect()
    each = 1.1 * rows / max(len(domains), 1)
    kept = F.create_map(*[F.lit(x) for domain, size in sizes or [("", 1)] for x in (domain, each / max(size, 1))])
    place = F.pmod("order", F.lit(1 << 20)) / float(1 << 20)
    chosen = labelled.where(place < F.element_at(kept, F.col("domain")))
    sample = chosen.groupBy("domain", "order").agg(F.first("text").alias("text"))
    counts = sample.select("domain", F.explode(words_of(F.col("text"))).alias("word")).groupBy("word", "domain").count()
    counts = saved(counts, "word-counts")
    in_domain = [F.sum(F.when(F.col("domain") == d, F.col("count")).otherwise(0)) for d in domains]
    totals = [total or 0 for total in counts.agg(*in_domain).first()]
    table = counts.groupBy("word").agg(F.sum("count").alias("uses"), F.array(*in_domain).alias("uses_in"))
    table = table.orderBy(F.desc("uses"), "word").limit(vocabulary)
    logs = [F.log((F.col("uses_in")[i] + 1.0) / (total + vocabulary)) for i, total in enumerate(totals)]
    return table.select("word", F.array(*logs).cast("array<double>").alias("evidence"))


def memberships(docs: DataFrame, model: DataFrame, domains: int, certainty: float = 20.0) -> DataFrame:
    """(row_id, source, equal_rows, tokens, posterior) of each row of docs (row_id, source, text) with words.

    The evidence of a document is that of its average known word, times `certainty`, so that long
    texts keep soft memberships. Texts without known words belong to all domains alike. Posteriors are
    rounded to a 25th of an even share. Rows with equal row_id are one row here.
    """
    evidence = [F.avg(F.col("evidence")[i]).alias(f"e{i}") for i in range(domains)]
    words = docs.select("row_id", "source", F.posexplode(words_of(F.col("text"))).alias("place", "word"))
    equal_rows = F.count_if(F.col("place") == 0)
    # The model has a fixed number of words, hence a bounded size.
    scored = words.join(F.broadcast(model), "word", "left").groupBy("row_id", "source").agg(
        equal_rows.alias("equal_rows"), (F.count(F.lit(1)) / equal_rows).cast("long").alias("tokens"), *evidence
    )
    scores = [F.coalesce(F.col(f"e{i}"), F.lit(0.0)) * certainty for i in range(domains)]
    highest = F.greatest(*scores) if domains > 1 else scores[0]
    added = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    scored = scored.withColumn("weights", F.array(*[F.exp(s - highest) for s in scores]))
    scored = scored.withColumn("weights", F.transform("weights", lambda w: F.round(w / added(F.col("weights")) * 25 * domains)))
    return scored.select("row_id", "source", "equal_rows", "tokens", F.transform("weights", lambda w: w / added(F.col("weights"))).alias("posterior"))


def fitted_rates(
    groups: DataFrame,
    targets: dict[int, float] | None = None,
    source_targets: dict[str, float] | None = None,
    domains: int = 1,
    flatten: float = 0.7,
    least_rate: float = 1.0,
    tolerance: float = 1e-4,
) -> DataFrame:
    """groups (source, posterior, tokens) with their `rate`.

    Descent stops when a step moves no more than `tolerance` of the corpus.
    """
    in_domains = [F.sum(F.col("tokens") * F.col("posterior")[d]) for d in range(domains)]
    total, *sums = groups.agg(F.sum("tokens"), *in_domains).first()
    if not total:
        return groups.withColumn("rate", F.lit(1.0))
    shares = [x / total for x in sums]
    wanted = [targets.get(d, 0.0) if targets else share**flatten for d, share in enumerate(shares)]
    wanted = [w / sum(wanted) for w in wanted] if sum(wanted) else shares

    share = F.sum("tokens") / F.lit(float(total))
    sources = groups.where("source is not null").groupBy("source").agg(share.alias("source_share"))
    if source_targets:
        weight = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for item in source_targets.items() for x in item]), F.col("source")), F.lit(0.0))
    else:
        weight = F.col("source_share") ** flatten
    sources = saved(sources.withColumn("weight", weight.cast("double")), "source-shares")
    ratio = F.max(F.when(F.col("weight") > 0, F.col("source_share") / F.col("weight")))
    known, weights, highest = sources.agg(F.sum("source_share"), F.sum("weight"), ratio).first()
    # The smallest mix in which no rate has to be below least_rate, if domains are spread evenly over sources.
    size = (least_rate or 1.0) * max((s / w for s, w in zip(shares, wanted, strict=True) if w), default=1.0)
    size *= highest * weights / known if weights else 1.0
    wanted_source = F.col("weight") * (size * known / weights) if weights else F.col("source_share") * size

    state = groups.join(sources.withColumn("source_target", wanted_source).drop("weight"), "source", "left")
    state = saved(state.select("*", (F.col("tokens") / total).alias("part"), F.lit(float(size)).alias("rate")), "rates")
    while True:
        now = state.agg(*[F.sum(F.col("part") * F.col("rate") * F.col("posterior")[d]) for d in range(domains)]).first()
        excess = [(x - size * w) / s if s else 0.0 for x, w, s in zip(now, wanted, shares, strict=True)]
        pull = sum((F.col("posterior")[d] * e for d, e in enumerate(excess)), F.lit(0.0))
        in_source = state.groupBy("source").agg(F.sum(F.col("part") * F.col("rate")).alias("in_source"))
        pull += F.coalesce((F.col("in_source") - F.col("source_target")) / F.col("source_share"), F.lit(0.0))
        rate = F.greatest(F.lit(float(least_rate)), F.col("rate") - STEP * pull)
        moved = (F.abs(rate - F.col("rate")) * F.col("part")).alias("moved")
        state = saved(state.join(in_source, "source", "left").select(*groups.columns, "source_share", "source_target", "part", rate.alias("rate"), moved), "rates")
        if state.agg(F.sum("moved")).first()[0] <= tolerance:
            return state.select(*groups.columns, "rate")


def mixed_rates(
    docs: DataFrame,
    labelled: DataFrame,
    targets: dict[str, float] | None = None,
    source: Column | None = None,
    source_targets: dict[str, float] | None = None,
    flatten: float = 0.7,
    least_rate: float = 1.0,
) -> DataFrame:
    """(document, tokens, posterior, rate, copies): how often to use each row of docs.

    document holds all columns of docs, whatever their names. labelled (text, domain) teaches the
    classifier; without any labelled text, all documents are of one domain. targets and source_targets
    give each domain's and each source's share of the mix; one that is missing there gets least_rate. By
    default, both are the shares in docs to the power `flatten`, which lifts small ones. Documents without
    source only count towards domains. Where the two kinds of targets contradict each other, the mix
    is the nearest to both. `copies` is the rate rounded up or down at random by a hash of the row, so that it
    equals the rate on average. A document without words has rate 1 and neither tokens nor posterior.
    """
    names = domain_names(labelled) or [""]
    source = F.lit(None).cast("string") if source is None else source
    docs = docs.select(F.struct("*").alias("document"), source.alias("source"), F.col("text").alias("text"), F.xxhash64("doc_id", "text", source).alias("row_id"))
    model = saved(domain_model(labelled, names), "domain-model")
    members = saved(memberships(docs, model, len(names)), "members")
    groups = saved(members.groupBy("source", "posterior").agg(F.sum(F.col("tokens") * F.col("equal_rows")).alias("tokens")), "member-groups")
    by_place = {d: targets.get(name, 0.0) for d, name in enumerate(names)} if targets else None
    rates = fitted_rates(groups, by_place, source_targets, len(names), flatten, least_rate)
    rates = rates.select(F.col("source").alias("rated_source"), F.col("posterior").alias("rated_posterior"), "rate")
    same = members["source"].eqNullSafe(rates["rated_source"]) & (members["posterior"] == rates["rated_posterior"])
    rated = members.join(rates, same).select("row_id", "tokens", "posterior", "rate")
    chance = F.pmod(F.xxhash64(F.lit("copies"), "row_id"), F.lit(1 << 20)) / float(1 << 20)
    rate = F.coalesce("rate", F.lit(1.0))
    return docs.select("document", "row_id").join(rated, "row_id", "left").select(
        "document", "tokens", "posterior", rate.alias("rate"), F.floor(rate + chance).cast("int").alias("copies")
    )


def mixed_sources(docs: DataFrame) -> DataFrame:
    """mixed_rates for a mix that lifts small sources and small languages.

    Each weighs its share of all words to the power 0.7. Languages are told from the texts.
    """
    return mixed_rates(docs, docs.select("text", F.col("lang").alias("domain")), source=F.col("source"))
