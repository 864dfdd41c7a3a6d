"""Mix the documents of several sources to target weights by weighted fair queueing.

Documents are shuffled by a hash of all their columns. Rows that are equal in all of them are counted first and
then numbered, so that each has a place of its own. A document's virtual finish time is the
number of words its source has queued up to its end, divided by the source's target; in
a second pass over a source the words of the first count too. Taking documents in order of finish time until the
total budget is used gives every source its share at any moment of the mix.

Running sums are taken in two steps (sums per slice, then within a slice), so no task
sorts a whole source or the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fillscope.llm.common import WORD, read, staged

SLICES = 4096


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...], share: float, most_copies: int
) -> DataFrame:
    """Target words of each source: ``sizes (source, source_size)`` plus ``target``.

    Sources in code-point order, null last, take ``weights`` in turn. Together they get
    ``share`` of all words by weight, but none more than ``most_copies`` times its own size; what
    that cuts off goes to the others by weight.
    """
    everything = Window.orderBy(F.lit(0))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighted = sizes.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int"))
    ).withColumn("cap", (most_copies * F.col("source_size")).cast("double"))
    # Sources reach their caps in the order of cap / weight as the level rises.
    order = [F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    budget = share * F.sum("source_size").over(everything.rowsBetween(*_ALL))
    level = (budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    levelled = weighted.withColumn("level", level).withColumn(
        "level",
        # It is highest where those below are capped and those above are not.
        F.max("level").over(everything.rowsBetween(*_ALL)),
    )
    target = F.least("cap", F.col("level") * F.col("weight"))
    return levelled.select("source", "source_size", target.alias("target"))


_ALL = (Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(df: DataFrame, value: str, keys: list[str], slice_: str, order: list[Column]) -> DataFrame:
    """Add ``upto``: the sum of ``value`` over rows of equal ``keys`` up to and with this one.

    Rows are in order of ``slice_`` and, within a slice, of ``order``.
    """
    sums = df.groupBy(*keys, slice_).agg(F.sum(value).alias("slice_sum"))
    earlier = Window.partitionBy(*keys).orderBy(slice_).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        *[F.col(k).alias(f"_{k}") for k in [*keys, slice_]],
        F.coalesce(F.sum("slice_sum").over(earlier), F.lit(0)).alias("start"),
    )
    same = F.lit(True)
    for key in [*keys, slice_]:
        same = same & F.col(key).eqNullSafe(F.col(f"_{key}"))
    within = Window.partitionBy(*keys, slice_).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        df.withColumn("inner", F.sum(value).over(within))
        .join(starts, same)
        .withColumn("upto", F.col("start") + F.col("inner"))
        .drop("inner", "start", *[f"_{k}" for k in [*keys, slice_]])
    )


def place(seed: int, number: Column | None = None) -> Column:
    """Where the ``number``-th row with this ``key`` stands in its source's shuffled queue."""
    number = F.col("number") if number is None else number
    draw = F.xxhash64(F.lit(seed), "key", number)
    return F.struct(F.pmod(draw, F.lit(SLICES)).alias("slice"), draw.alias("draw"), F.col("key"), number.alias("number"))


def row_key(docs: DataFrame) -> Column:
    """Hash of all columns: rows of equal key are the same document."""
    return F.xxhash64(*docs.columns)


def sized_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size, key`` of the documents, equal ones once with their number ``rows``."""
    sizes = docs.select("doc_id", "source", word_count().alias("size"), row_key(docs).alias("key"))
    return staged(sizes.groupBy(*sizes.columns).agg(F.count("*").alias("rows")), "mixing")


def mix_plan(
    sized: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most_copies: int = 2,
    seed: int = 17,
) -> DataFrame:
    """Per source of ``sized (source, size, key, rows)``, how far the mix takes its queue.

    Rows ``source, source_size, target, passes, last``: all documents are taken ``passes``
    times, those up to and with the place ``last`` once more. Documents are taken whole. Those of size 0
    stand in no queue. The same input gives the same plan.
    """
    sizes = sized.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    targets = staged(source_targets(sizes, weights, share, most_copies), "mixing")
    known = targets.withColumnRenamed("source", "of")
    at = place(seed)
    queued = running_sum(
        numbered(sized.where("size > 0")).select("source", "size", at.alias("place"), at["slice"].alias("slice")),
        "size", ["source"], "slice", [F.col("place")],
    )
    finish = (F.col("pass") * F.col("source_size") + F.col("upto")) / F.col("target")
    entries = (
        queued.join(known, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(most_copies - 1))))
        .select("source", "size", "place", "pass", finish.alias("finish"))
        # Every source reaches its target at finish time 1; later entries are rarely needed.
        .withColumn("slice", F.floor(F.least("finish", F.lit(4.0)) * (SLICES // 4)).cast("long"))
    )
    entries = staged(entries, "mixing")
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    running = F.sum("words").over(Window.orderBy("slice"))
    # Slices of time within the budget are taken whole; the first beyond it is sorted and cut.
    beyond = (
        entries.groupBy("slice").agg(F.sum("size").alias("words"))
        .withColumn("upto", running).where(F.col("upto") > budget + 0.5)
        .orderBy("slice").select("slice", (F.col("upto") - F.col("words")).alias("before")).first()
    )
    if beyond:
        order = Window.partitionBy("slice").orderBy("finish", F.col("source").asc_nulls_last(), "place", "pass")
        run = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
        cut = entries.where(F.col("slice") == beyond.slice).withColumn("run", run)
        taken = entries.where(F.col("slice") < beyond.slice).unionByName(
            cut.where(F.col("run") + beyond.before <= budget + 0.5).drop("run")
        )
    else:
        taken = entries
    last = taken.groupBy(F.col("source").alias("from")).agg(F.max(F.struct("pass", "place")).alias("last"))
    return staged(
        targets.join(last, F.col("source").eqNullSafe(F.col("from")), "left").select(
            "source", "source_size", "target",
            F.coalesce("last.pass", F.lit(0)).alias("passes"), F.col("last.place").alias("last"),
        ),
        "mixing",
    )


def numbered(sized: DataFrame) -> DataFrame:
    """One row per document again: equal ones get the numbers 1 to ``rows``."""
    return sized.withColumn("number", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))


def copies_taken(number: Column, seed: int) -> Column:
    """How often the mix takes a row, from its source's ``plan``."""
    again = F.coalesce(place(seed, number) <= F.col("plan.last"), F.lit(False)).cast("int")
    return F.when(F.col("size") > 0, F.col("plan.passes") + again).otherwise(0)


def with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows with their source's ``plan``, of which there is one row per source."""
    return rows.join(plan.select(F.struct(*plan.columns).alias("plan")), F.col("source").eqNullSafe(F.col("plan.source")))


def mixed(docs: DataFrame, sized: DataFrame, plan: DataFrame, seed: int = 17) -> DataFrame:
    """Documents as often as the mix takes them; ``sized`` comes from :func:`sized_documents`.

    A scan that compares each document's place with its source's. Only documents that have equal ones are
    shuffled: they are counted, and taken as often as all of them together.
    """
    columns = docs.columns
    has_words = F.coalesce(F.regexp_like("text", F.lit(WORD)), F.lit(False)).cast("int")
    keyed = docs.select(F.struct(*columns).alias("doc"), "source", has_words.alias("size"), row_key(docs).alias("key"))
    repeats = staged(sized.where("rows > 1").select("key").distinct(), "mixing")
    one = F.lit(1).cast("long")
    if repeats.isEmpty():
        taken = with_plan(keyed, plan).select("doc", copies_taken(one, seed).alias("copies"))
    else:
        once = with_plan(keyed.join(repeats, "key", "left_anti"), plan).select("doc", copies_taken(one, seed).alias("copies"))
        equal = keyed.join(repeats, "key", "left_semi").groupBy("doc", "source", "size", "key").agg(F.count("*").alias("rows"))
        each = F.transform(F.sequence(one, "rows"), lambda i: copies_taken(i, seed))
        total = F.aggregate(each, F.lit(0), lambda a, b: a + b)
        taken = once.unionByName(with_plan(equal, plan).select("doc", total.alias("copies")))
    return taken.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def word_count(text: str = "text") -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words the mix takes of every document, with its source's size and target."""
    sized = sized_documents(read(spark, folder, "documents"))
    copies = copies_taken(F.col("number"), seed=17)
    return with_plan(numbered(sized), mix_plan(sized)).select(
        "doc_id", "size", "plan.source_size", "plan.target", (F.col("size") * copies).alias("taken"), "plan.source"
    )
