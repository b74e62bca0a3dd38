"""Even shards that keep linked documents together, by balanced label propagation.

A good start is laid out directly. Large groups of equal texts are placed first, each in as few shards
as possible. The other groups lie side by side along the room that is left, and documents without links
fill every shard up to its exact quota.

From there, shard labels spread over all links, those between equal texts and any others that are given. In each
round, every document looks for the shard that holds most of its neighbours. If that beats its own, it trades
places with a document that wishes to go the other way, or with one that has no links. Trades leave all sizes as
they are. The rounds end when they no longer bring more linked documents together.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mentionkit.llm.tables import HOT_SHARE, join_keys, stored

#: Rows that one window of the numbering sorts, about.
RUN_ROWS = 50_000


def numbered(rows: DataFrame, by: Sequence[str], total: int) -> DataFrame:
    """``rows`` (with a unique column ``row``) and ``number``, 0, 1, ... within each group of ``by``.

    Groups are cut into hashed runs that are numbered side by side and then shifted, so a large
    group is not sorted in one task.
    """
    runs = max(1, total // RUN_ROWS)
    cut = rows.withColumn("run", F.pmod(F.xxhash64("row"), F.lit(runs)))
    sizes = cut.groupBy(*by, "run").count()
    before = Window.partitionBy(*by).orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(*by, "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))
    within = F.row_number().over(Window.partitionBy(*by, "run").orderBy("row")) - 1
    return cut.withColumn("within", within).join(shifts, [*by, "run"]).withColumn(
        "number", F.col("within") + F.col("shift")
    ).drop("run", "within", "shift")


def _of_shard(values: Sequence[float], shard: Column) -> Column:
    return F.get(F.lit(list(values)), shard)


def _large_places(large: Sequence[tuple[int, int]], free: list[int]) -> list[tuple[int, int, int, int, int]]:
    """(link, first, end, shard, lead) for runs of the rows of large groups; takes their room from ``free``.

    A group goes where it fits most closely, or else fills the emptiest shards, so it needs as few as
    can be. ``lead`` is the room left in the shard before the run is placed.
    """
    places = []
    for link, count in sorted(large, key=lambda group: (-group[1], group[0])):
        first = 0
        while first < count:
            fitting = [shard for shard, room in enumerate(free) if room >= count - first]
            shard = min(fitting, key=free.__getitem__) if fitting else max(range(len(free)), key=free.__getitem__)
            end = min(count, first + free[shard])
            places.append((link, first, end, shard, free[shard]))
            free[shard] -= end - first
            first = end
    return places


def _line(free: Sequence[int], rows: int) -> list[float]:
    """Where each shard begins on a line of ``rows`` rows, with equal room spared in all shards that have it."""
    low, high = 0.0, float(max(free))
    for _ in range(60):
        spared = (low + high) / 2
        low, high = (spared, high) if sum(max(0.0, room - spared) for room in free) >= rows else (low, spared)
    return [sum(max(0.0, room - low) for room in free[:shard]) for shard in range(len(free))]


def group_places(linked: DataFrame, groups: DataFrame, quota: list[int], total: int) -> DataFrame:
    """``row``, ``shard`` and ``slot`` of the rows of ``linked`` (row, link) that stay with their group.

    ``groups`` has the ``count`` of every link. Rows that exceed a shard's quota are left out; only
    the last group of a shard can have such rows.
    """
    ranked = numbered(linked, ["link"], total)
    large = groups.where(F.col("count") > total * HOT_SHARE)
    free = list(quota)
    runs = _large_places([(row["link"], row["count"]) for row in large.collect()], free)
    schema = "link long, first long, end long, shard int, lead long"
    runs = F.broadcast(linked.sparkSession.createDataFrame(runs, schema))
    slot = _of_shard(quota, F.col("shard")) - F.col("lead") + F.col("number") - F.col("first")
    placed = ranked.join(runs, "link").where("number >= first and number < end").select("row", "shard", slot.alias("slot"))

    small = groups.where(F.col("count") <= total * HOT_SHARE)
    small = small.withColumn("run", F.pmod(F.xxhash64("link"), F.lit(max(1, total // RUN_ROWS))))
    before = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    sums = small.groupBy("run").agg(F.sum("count").alias("rows"))
    shifts = sums.select("run", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("shift"))
    within = F.sum("count").over(Window.partitionBy("run").orderBy("link")) - F.col("count")
    small = small.withColumn("within", within).join(shifts, "run").withColumn("start", F.col("within") + F.col("shift"))
    line = _line(free, small.agg(F.sum("count")).first()[0] or 0)
    shard = F.size(F.filter(F.lit(line), lambda begin: begin <= F.col("start"))) - 1
    small = stored(small.select("link", "start", shard.alias("shard")), "groups")
    firsts = {row["shard"]: row["first"] for row in small.groupBy("shard").agg(F.min("start").alias("first")).collect()}
    leads = [quota[shard] - free[shard] - firsts.get(shard, 0) for shard in range(len(quota))]
    slot = F.col("start") + F.col("number") + _of_shard(leads, F.col("shard"))
    others = ranked.join(small, "link").select("row", "shard", slot.alias("slot"))
    return placed.union(others.where(F.col("slot") < _of_shard(quota, F.col("shard"))))


def pairs_apart(shares: DataFrame) -> float:
    """The pairs of linked rows in different shards; ``shares`` has the ``count`` of each link in each shard."""
    links = shares.groupBy("link").agg(F.sum("count").alias("rows"), F.sum(F.col("count") * F.col("count")).alias("together"))
    return links.agg(F.sum((F.col("rows").cast("double") * F.col("rows") - F.col("together")) / 2)).first()[0] or 0.0


def _wishes(held: DataFrame, shares: DataFrame, total: int, turn: int) -> DataFrame:
    """``row``, ``shard``, ``slot`` and ``target`` of the rows that have more neighbours in shard ``target`` than in their own.

    Of a row's links, the one with most rows in a single other shard names the target. A hash that changes with the
    ``turn`` decides between shards that hold as many rows of a link, so about as many rows wish to go one way as the other.
    """
    most = F.max(F.struct("count", F.xxhash64("link", "shard", F.lit(turn)), "shard")).alias("most")
    best = shares.groupBy("link").agg(most).select("link", F.col("most.shard").alias("target"), F.col("most.count").alias("there"))
    votes = join_keys(held, shares.join(best, "link"), ["link", "shard"], total)
    away = F.when(F.col("target") != F.col("shard"), F.struct("there", "target"))
    chosen = votes.groupBy("row", "shard", "slot").agg(F.sum(F.col("count") - 1).alias("here"), F.max(away).alias("away"))
    return chosen.where("away.there > here").select("row", "shard", "slot", "away.target")


def _trades(wishes: DataFrame, free: DataFrame, total: int) -> DataFrame:
    """New ``shard`` and ``slot`` of the rows that trade places: with an opposite wish first, else with a row of ``free``."""
    paired = numbered(wishes, ["shard", "target"], total)
    opposite = paired.select(F.col("target").alias("shard"), F.col("shard").alias("target"), "number", F.col("slot").alias("new_slot"))
    mutual = stored(paired.join(opposite, ["shard", "target", "number"]).select("row", F.col("target").alias("shard"), F.col("new_slot").alias("slot")), "trades")
    rest = numbered(wishes.join(mutual.select("row"), "row", "left_anti"), ["target"], total)
    givers = numbered(free, ["shard"], total).select(
        F.col("shard").alias("target"), "number", F.col("row").alias("giver"), F.col("slot").alias("given_slot")
    )
    sides = F.array(
        F.struct("row", F.col("target").alias("shard"), F.col("given_slot").alias("slot")), F.struct(F.col("giver").alias("row"), "shard", "slot")
    )
    given = rest.join(givers, ["target", "number"]).select(F.explode(sides).alias("side")).select("side.*")
    return mutual.union(given)


def propagated(places: DataFrame, members: DataFrame, total: int, least_gain: float = 0.01) -> DataFrame:
    """``places`` (row, shard, slot) after trades that bring rows with a common link together.

    ``members`` lists the links of each linked row as (row, link). Ends after a round that lowers the pairs apart by less
    than ``least_gain`` of them; a round that raises them is undone.
    """
    linked = members.select("row").distinct()
    before, earlier = None, places
    for turn in count():
        held = members.join(places, "row")
        shares = stored(held.groupBy("link", "shard").count(), "shares")
        apart = pairs_apart(shares)
        if before is not None and apart > before * (1 - least_gain):
            return places if apart < before else earlier
        wishes = stored(_wishes(held, shares, total, turn), "wishes")
        if wishes.isEmpty():
            return places
        moves = _trades(wishes, places.join(linked, "row", "left_anti"), total).toDF("row", "new_shard", "new_slot")
        moved = places.join(moves, "row", "left").select(
            "row", F.coalesce("new_shard", "shard").alias("shard"), F.coalesce("new_slot", "slot").alias("slot")
        )
        before, earlier, places = apart, places, stored(moved, "places")


def balanced_shards(docs: DataFrame, shards: int = 40, related: DataFrame | None = None) -> DataFrame:
    """Per row of ``docs``: doc_id, size, text_crc32, law, shard (from 0) and slot (from 0, without gaps).

    The law is ``rows``: the shards' row counts differ by one at most. size is the text's UTF-8 bytes
    and 16 more; a null text counts as empty. Equal texts are linked, nulls and empty texts included;
    repeated rows are rows of their own. ``related`` may name further groups to keep together, such as near-duplicates,
    as (doc_id, group); ids that it lacks and null groups add no link. grown_shard is always null: this law moves rows
    when the number of shards changes.
    """
    text = F.coalesce("text", F.lit(""))
    own = docs.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text, F.octet_length(text)).alias("link"),
        F.monotonically_increasing_id().alias("row"),
    )
    own = stored(own, "sizes")
    total = own.count()
    groups = stored(own.groupBy("link").count().where("count > 1"), "links")
    linked = stored(join_keys(own.select("row", "link"), groups, ["link"], total, "left_semi"), "linked")
    quota = [total // shards + (shard < total % shards) for shard in range(shards)]
    seated = stored(group_places(linked, groups, quota, total), "places")
    taken = dict.fromkeys(range(shards), 0) | {row["shard"]: row["count"] for row in seated.groupBy("shard").count().collect()}
    starts = [sum(quota[s] - taken[s] for s in range(shard)) for shard in range(shards)]
    rest = numbered(own.select("row").join(seated, "row", "left_anti").withColumn("all", F.lit(0)), ["all"], total)
    shard = F.size(F.filter(F.lit(starts), lambda start: start <= F.col("number"))) - 1
    rest = rest.withColumn("shard", shard)
    slot = F.col("number") - _of_shard(starts, F.col("shard")) + _of_shard([taken[s] for s in range(shards)], F.col("shard"))
    places = seated.select("row", "shard", "slot").union(rest.select("row", "shard", slot))
    places = places.select("row", F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"))
    if related is not None:
        groups_of = related.toDF("doc_id", "group").where("group is not null").distinct()
        more = own.select("doc_id", "row").join(groups_of, "doc_id").select("row", F.xxhash64("group", F.lit("related")).alias("link"))
        shared = more.groupBy("link").count().where("count > 1")
        linked = stored(linked.unionByName(join_keys(more, shared, ["link"], total, "left_semi")), "linked")
    places = propagated(stored(places, "places"), linked, total)
    return own.join(places, "row").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
