"""Quality rules whose cutoffs limit how many good documents they reject.

Each rule compares one share of a text (symbols, capitals, repeats...) with a cutoff per
language. Cutoffs are chosen on labelled documents: going from the strictest cutoff down, an
exact binomial test must show that less than RISK of the good documents lies above it.
Languages with too few good labelled documents to prove anything are tested together and share
their cutoffs; the limit then holds for all of them taken together. The tests of all rules and
groups share one error level, so all guarantees hold together with probability 1 - ERROR. Among
the proven cutoffs a rule takes the one that tells the labels apart best; a rule without enough
labels even so, and a language without any, rejects nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.llm.tables import stored, table

#: Largest share of a language's good documents that one rule may reject, and the probability
#: that any cutoff breaks this limit.
RISK = 0.01
ERROR = 0.05

#: Cutoffs on trial, per word or line: STEPS values falling from HIGHEST by the factor FALL.
HIGHEST, FALL, STEPS = 4.0, 0.8, 32

#: Base rules: fewest words, and the largest percentage of words in repeated three-word windows.
FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50

_SPACE = r"[\x20\x09-\x0D]"
_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_RULES = ["symbols", "capitals", "exclamations", "repeated_lines", "repeated_words"]


def _repeated_words(windows: Column) -> Column:
    """Words inside windows that occur at least twice, from the windows' hashes in order."""
    ordered = F.sort_array(F.transform(windows, lambda value, at: F.struct(value.alias("value"), at.alias("at"))))

    def covered(entries: Column) -> Column:
        twice = F.transform(entries, lambda entry, i: F.when(
            (entry["value"] == F.get(entries, i - 1)["value"]) | (entry["value"] == F.get(entries, i + 1)["value"]),
            entry["at"]))
        return F.transform(F.array(F.sort_array(F.array_compact(twice))), lambda found: F.aggregate(
            F.transform(found, lambda at, i: F.least(F.lit(3), F.get(found, i + 1) - at)),
            F.lit(0).cast("long"), lambda total, size: total + size))[0]

    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
        F.transform(F.array(ordered), covered)[0])


def measure(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by the counts and shares that the rules use; other columns stay."""
    others = [c for c in docs.columns if c != "text"]
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(
        *others, F.array_remove(F.split(text, _SPACE + "+"), "").alias("words"), lines.alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("capitals"), F.regexp_count(text, F.lit("!")).alias("exclamations"))
    words = F.col("words")
    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                          lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))
    counted = split.select(
        *others, F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        "n_symbols", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"), "capitals", "exclamations", windows.alias("windows"))
    counted = counted.withColumn("n_repeat_words", _repeated_words(F.col("windows"))).drop("windows")
    word, line = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    shares = F.array(F.col("n_symbols") / word, F.col("capitals") / word, F.col("exclamations") / word,
                     F.col("n_dup_lines") / line, F.col("n_repeat_words") / word)
    failed = (F.col("n_words") < FEWEST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    measures = F.struct(*_MEASURES, failed.alias("base_failed"), shares.alias("shares"))
    # a generator keeps later filters from being pushed below, where they would count everything again
    return counted.select(*others, F.explode(F.array(measures)).alias("measures")).select(*others, "measures.*")


def _log_factorial(n: Column) -> Column:
    """Stirling's series, taken eight places further up where it is exact to double precision."""
    z = n.cast("double") + 9
    series = (z - 0.5) * F.log(z) - z + 0.9189385332046727 + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    return series - sum((F.log(n + i) for i in range(2, 9)), F.log(n + 1))


def binomial_tail(found: Column, trials: Column, share: float) -> Column:
    """Probability of at most ``found`` hits in ``trials`` with the given chance, up to rounding."""
    likeliest = (_log_factorial(trials) - _log_factorial(found) - _log_factorial(trials - found)
                 + found * F.log(F.lit(share)) + (trials - found) * F.log(F.lit(1 - share)))
    start = F.struct(F.exp(likeliest).alias("term"), F.exp(likeliest).alias("total"))
    steps = F.least(found, F.ceil(60 + 10 * F.sqrt(trials))).cast("int")  # further terms vanish

    def add(state: Column, step: Column) -> Column:
        hits = found - step
        term = state["term"] * (hits + 1) * (1 - share) / ((trials - hits) * share)
        return F.struct(term.alias("term"), (state["total"] + term).alias("total"))

    below = F.when(steps > 0, F.sequence(F.lit(1), F.greatest(steps, F.lit(1)))).otherwise(F.array().cast("array<int>"))
    # above the expected number of hits the tail is about a half or more: no evidence
    return F.when(found > trials * share, F.lit(1.0)).otherwise(F.aggregate(below, start, add)["total"])


def _tests(groups: DataFrame, rules: int) -> Column:
    """How many rules are tested, which share the error level."""
    return groups.agg(F.count("*") * rules).scalar()


def _groups(labelled: DataFrame, rules: int) -> DataFrame:
    """The group in which each language is tested: its own, or that of all small languages."""
    sizes = labelled.groupBy("lang").agg(F.sum("good").alias("n_good"))
    tests = _tests(labelled.select("lang").distinct(), rules)
    # the proof for a cutoff that rejects no good document at all
    alone = F.pow(F.lit(1 - RISK), F.col("n_good")) <= ERROR / tests
    return sizes.select("lang", F.struct(alone.alias("alone"), F.when(alone, F.col("lang")).otherwise("").alias("name")).alias("group"))


def choose_cutoffs(labelled: DataFrame, rules: int = len(_RULES)) -> DataFrame:
    """One row per language with the cutoff of each rule, null for rules that reject nothing.

    ``labelled`` has ``lang``, ``shares`` (one for each of the ``rules``) and ``good`` (0 or 1) of the
    labelled documents.
    """
    groups = _groups(labelled, rules)
    # the number of trial cutoffs below a value; the strictest cutoff has number 1
    passed = F.floor(F.log(F.col("value") / HIGHEST) / F.log(F.lit(FALL))) + 2
    step = F.when(F.col("value") > HIGHEST, 1).when(F.col("value") > 0, passed).otherwise(STEPS + 1)
    counts = (labelled.join(F.broadcast(groups), "lang")
              .select("group", "good", F.posexplode("shares").alias("rule", "value"))
              .groupBy("group", "rule", F.least(step, F.lit(STEPS + 1)).cast("int").alias("step"))
              .agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")))
    trials = (counts.select("group", "rule").distinct()
              .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(STEPS + 1)))))
    of_rule = Window.partitionBy("group", "rule")
    strictest_first = of_rule.orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    none = F.lit(0).cast("long")
    summed = (trials.join(counts, ["group", "rule", "step"], "left")
              .select("group", "rule", "step", F.sum(F.coalesce("good", none)).over(strictest_first).alias("false_rejections"),
                      F.sum(F.coalesce("bad", none)).over(strictest_first).alias("found"),
                      F.sum(F.coalesce("good", none)).over(of_rule).alias("n_good")))
    tests = _tests(groups.select("group").distinct(), rules)
    proven = binomial_tail(F.col("false_rejections"), F.col("n_good"), RISK) <= ERROR / tests
    best = F.max_by("step", F.struct(F.col("found") - F.col("false_rejections"), -F.col("step")))
    chosen = (summed.where(F.col("step") <= STEPS)
              .withColumn("proven", F.min(proven).over(strictest_first))
              .where(F.col("proven") & (F.col("found") > F.col("false_rejections")))
              .groupBy("group", "rule").agg((HIGHEST * F.pow(F.lit(FALL), best - 1)).alias("cutoff")))
    chosen = chosen.groupBy("group").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    return groups.join(chosen, "group").select("lang", "cutoffs")


def _examples(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """Language, shares and ``good`` (0 or 1) of all labelled documents.

    Texts are measured where they lie; only their few numbers move to meet the labels.
    """
    good = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(
        (F.min("quality") > 0).cast("int").alias("good"))
    return measured.select("doc_id", _language().alias("lang"), "shares").join(good, "doc_id").select("lang", "shares", "good")


def _language() -> Column:
    return F.coalesce("lang", F.lit(""))


def _above(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``above``: whether any share lies above its language's cutoff. There is a row per language."""
    above = F.exists(F.map_entries("cutoffs"), lambda c: F.get("shares", c["key"]) > c["value"])
    cutoffs = F.broadcast(cutoffs.withColumnRenamed("lang", "cutoffs_of"))
    return (measured.join(cutoffs, _language() == F.col("cutoffs_of"), "left")
            .withColumn("above", F.coalesce(above, F.lit(False))))


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measure whole texts and decide which documents to keep.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; ``labels`` needs ``doc_id`` and
    ``quality`` (1 good, 0 bad; null labels are ignored, the lowest of several counts). Other
    columns are ignored. Words are runs of characters other than ASCII white space.

    Returns a row per input row: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words`` (words in
    three-word windows found at least twice), ``base_failed`` and ``kept``. Null texts count as
    empty and fail the base rules; a null language is a language of its own. Repeated rows and
    null ids pass through; an empty table gives an empty result.
    """
    measured = stored(measure(docs.select("doc_id", "lang", "text")), "quality_rules")
    examples = _examples(measured.where("not base_failed"), labels)
    judged = _above(measured, choose_cutoffs(stored(examples, "quality_rules")))
    return judged.select("doc_id", *_MEASURES, "base_failed", (~F.col("base_failed") & ~F.col("above")).alias("kept"))


def _with_brevity(measured: DataFrame) -> DataFrame:
    """Let shortness be a share like the others, with a cutoff that must be proven too."""
    return measured.withColumn("shares", F.concat("shares", F.array(FEWEST_WORDS / F.greatest("n_words", F.lit(1)))))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that no proven cutoff rejects, with all their columns.

    Takes the tables of :func:`judge_quality` but not its fixed base rules: here shortness is judged
    by a proven cutoff as well, so that short good documents stay. Texts without a word always go. Null
    languages are a language of their own; repeated rows and null ids are judged like any other. An
    empty table gives an empty result.

    Texts are measured twice, where they lie: first to choose the cutoffs from all labelled ones, then
    to judge them. So no text is moved or stored.
    """
    rules = len(_RULES) + 1
    examples = _examples(_with_brevity(measure(docs.select("doc_id", "lang", "text"))), labels)
    cutoffs = choose_cutoffs(stored(examples, "quality_rules"), rules)
    rows = _with_brevity(measure(docs.select(F.struct("*").alias("row"), "lang", "text")))
    return _above(rows, cutoffs).where("n_words > 0 and not above").select("row.*")


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdicts for the whole ``documents`` table."""
    return judge_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
