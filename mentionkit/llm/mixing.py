"""Mixing documents to target weights by soft domain membership.

A word-based classifier learned from a labelled table gives every document a probability for each
domain. Nonnegative rates (how often each document is used) are then fitted by projected-gradient
least squares, so that the expected tokens of the domains meet their targets. Everything runs as
DataFrame expressions; the caller only sees one number per domain and step.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionkit.llm.tables import join_keys, stored

#: A document's words count as at most this many independent pieces of evidence.
EVIDENCE = 30
#: Gradient steps after which the rates are written down, which keeps the plans short.
STEPS_PER_TABLE = 10


def words_of(text: Column) -> Column:
    """Lower-case words of a text; an empty or null text gives one empty word."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+")


def word_evidence(
    labelled: DataFrame, domain: str, domains: Sequence[str], texts_each: int, vocabulary: int
) -> DataFrame:
    """Per frequent word its log-probability in every domain (``word``, ``evidence``).

    Read from about ``texts_each`` whole texts per domain, chosen by a hash of doc_id. The
    ``vocabulary`` words seen most often are kept, so the table is small whatever the corpus.
    """
    sizes = {row[domain]: row["count"] for row in labelled.groupBy(domain).count().collect()}
    chosen = F.lit(False)
    for name in domains:
        share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * sizes[name]
        chosen |= (F.col(domain) == name) & (share < texts_each * 1_000_000)
    seen = labelled.where(chosen).select(F.col(domain).alias("domain"), F.explode(words_of(F.col("text"))).alias("word"))
    times = [F.count(F.when(F.col("domain") == name, 1)).alias(f"n{i}") for i, name in enumerate(domains)]
    counts = seen.where("word <> ''").groupBy("word").agg(F.count("*").alias("n"), *times)
    top = stored(counts.orderBy(F.desc("n"), "word").limit(vocabulary), "words")
    totals = top.agg(*(F.sum(f"n{i}") for i in range(len(domains)))).first()
    logs = [F.log((F.col(f"n{i}") + 0.5) / ((totals[i] or 0) + 0.5 * vocabulary)) for i in range(len(domains))]
    return top.select("word", *(log.alias(f"e{i}") for i, log in enumerate(logs)))


def domain_posteriors(
    docs: DataFrame, labelled: DataFrame, domain: str, texts_each: int = 2000, vocabulary: int = 2000
) -> tuple[list[str], DataFrame]:
    """The domains, and per doc_id of ``docs`` its ``rows``, ``tokens`` (words) and probability ``p0``, ``p1``, ... of each.

    ``labelled`` has doc_id, text and the column ``domain``; rows without a domain are skipped. A text
    without known words has equal probabilities. Rows that repeat a doc_id count as one document.
    """
    labelled = labelled.where(F.col(domain).isNotNull())
    domains = sorted(row[0] for row in labelled.select(domain).distinct().collect())
    if not domains:
        sizes = docs.select("doc_id", F.size(F.filter(words_of(F.col("text")), lambda word: word != "")).alias("tokens"))
        return [], sizes.groupBy("doc_id").agg(F.count("*").alias("rows"), F.sum("tokens").alias("tokens"))
    evidence = word_evidence(labelled, domain, domains, texts_each, vocabulary)
    words = docs.select("doc_id", F.posexplode(words_of(F.col("text"))).alias("at", "word"))
    tokens = F.count(F.when(F.col("word") != "", 1)).alias("tokens")
    sums = [F.coalesce(F.sum(f"e{i}"), F.lit(0.0)).alias(f"s{i}") for i in range(len(domains))]
    summed = (
        words.join(F.broadcast(evidence), "word", "left")
        .groupBy("doc_id")
        .agg(F.count(F.when(F.col("at") == 0, 1)).alias("rows"), tokens, F.count("e0").alias("known"), *sums)
    )
    weight = F.least(F.lit(1.0), EVIDENCE / F.greatest("known", F.lit(1)))
    scores = [F.col(f"s{i}") * weight for i in range(len(domains))]
    best = F.greatest(*scores) if len(scores) > 1 else reduce(add, scores, F.lit(0.0))
    likely = summed.select("doc_id", "rows", "tokens", *(F.exp(score - best).alias(f"l{i}") for i, score in enumerate(scores)))
    whole = reduce(add, (F.col(f"l{i}") for i in range(len(domains))), F.lit(0.0))
    chances = [(F.col(f"l{i}") / whole).alias(f"p{i}") for i in range(len(domains))]
    return domains, stored(likely.select("doc_id", "rows", "tokens", *chances), "posteriors")


def fit_rates(
    members: DataFrame,
    targets: Sequence[float],
    least: float = 0.0,
    tolerance: float = 1e-3,
    most_steps: int = 300,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """``members`` (doc_id, tokens, p0, p1, ...) with the ``rate`` of each document, at least ``least``.

    The expected tokens of domain k are the sum of rate x tokens x pk. Each step moves the rates down
    the gradient of the squared, size-weighted distance to ``targets`` and back to the allowed range.
    It ends when all targets are met within ``tolerance``, or when the distance no longer shrinks
    because no allowed rates meet them; then it warns of the domains (by ``names``) that stay off by over a hundredth.
    Raises if neither happens in ``most_steps`` steps.
    """
    p = [F.col(f"p{i}") for i in range(len(targets))]
    state = members.withColumn("rate", F.greatest(F.lit(1.0), F.lit(float(least))))
    natural, before = None, None
    for step in range(most_steps):
        tokens = state.agg(*(F.coalesce(F.sum(F.col("rate") * F.col("tokens") * each), F.lit(0.0)) for each in p)).first()
        natural = natural or [max(1.0, value) for value in tokens]
        off = [(value - target) / size for value, target, size in zip(tokens, targets, natural)]
        distance = sum(size * each * each for size, each in zip(natural, off))
        met = all(abs(value - target) <= tolerance * max(1.0, target) for value, target in zip(tokens, targets))
        if met or (before is not None and before - distance <= 1e-3 * before):
            named = zip(names or range(len(targets)), tokens, targets)
            missed = [f"{name} {value:.0f} instead of {target:.0f}" for name, value, target in named if abs(value - target) > 0.01 * max(1.0, target)]
            if missed:
                warnings.warn(f"no allowed rates meet these token targets: {', '.join(missed)}", stacklevel=2)
            return state
        before = distance
        slope = reduce(add, (each * value for each, value in zip(p, off)), F.lit(0.0))
        state = state.withColumn("rate", F.greatest(F.lit(float(least)), F.col("rate") - slope))
        if step % STEPS_PER_TABLE == STEPS_PER_TABLE - 1:
            state = stored(state, "rates")
    raise RuntimeError(f"the rates did not settle in {most_steps} steps")


def token_targets(tokens: Sequence[float], weights: Sequence[float]) -> list[float]:
    """Token targets in proportion to ``weights``, with so high a total that every domain grows a little.

    The spare twentieth keeps the rates off their lower bound, where they would settle slowly. A domain of weight 0
    does not raise the total; its target is 0.
    """
    total = max((value / weight for value, weight in zip(tokens, weights) if weight), default=0.0)
    return [weight * total * 1.05 for weight in weights]


def mixing_rates(
    docs: DataFrame,
    labelled: DataFrame,
    domain: str = "lang",
    power: float = 0.7,
    least: float = 1.0,
    weights: Mapping[str, float] | None = None,
) -> DataFrame:
    """Per doc_id of ``docs``: its rows and tokens, likeliest domain and its probability, rate and copies.

    ``weights`` gives the share of tokens that each domain shall have, in any unit; it must name every domain
    of ``labelled``. Without it the targets raise small domains: their tokens follow the natural ones to the given
    ``power``. With ``least`` 1 every document is used at least once, so a domain cannot shrink and the others grow
    instead. copies is the rate rounded up or down by a hash of doc_id, so that the copies' tokens meet the
    targets on average. Targets out of reach are warned of. Without labelled rows every rate is 1.
    """
    domains, members = domain_posteriors(docs, labelled, domain)
    if domains and weights is not None and (set(weights) != set(domains) or min(weights.values()) < 0):
        raise ValueError(f"weights must be given for these domains, none below 0: {domains}")
    p = [F.col(f"p{i}") for i in range(len(domains))]
    natural = members.agg(F.count("*"), *(F.coalesce(F.sum(F.col("tokens") * each), F.lit(0.0)) for each in p)).first()[1:]
    shares = [value**power for value in natural] if weights is None else [weights[name] for name in domains]
    if domains:
        fitted = fit_rates(members, token_targets(natural, shares), least, names=domains)
    else:
        fitted = members.withColumn("rate", F.lit(1.0))
    options = [F.struct(each.alias("p"), F.lit(name).alias("name")) for each, name in zip(p, domains)]
    nothing = F.struct(F.lit(None).cast("double").alias("p"), F.lit(None).cast("string").alias("name"))
    likeliest = F.array_max(F.array(*options)) if options else nothing
    luck = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    return fitted.withColumn("best", likeliest).select(
        "doc_id",
        "rows",
        "tokens",
        F.col("best.name").alias("domain"),
        F.col("best.p").alias("probability"),
        "rate",
        F.floor(F.col("rate") + luck).cast("int").alias("copies"),
    )


def mixed(
    docs: DataFrame, labelled: DataFrame, domain: str = "lang", power: float = 0.7, weights: Mapping[str, float] | None = None
) -> DataFrame:
    """The rows of ``docs``, each as often as its rate says and at least once, with all their columns.

    Rows that share a doc_id, null included, share its rate, however many they are.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col("doc_id").cast("string")), F.lit("")).alias("__id")
    rates = mixing_rates(docs, labelled, domain, power, weights=weights)
    rates = stored(rates.select(name, F.col("rows").alias("count"), F.col("copies").alias("__copies")), "copies")
    total = rates.agg(F.sum("count")).first()[0] or 0
    own = docs.select(name, F.struct(*map(docs.__getitem__, docs.columns)).alias("__row"))
    repeated = join_keys(own, rates, ["__id"], total).withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
    return repeated.select("__row.*")
