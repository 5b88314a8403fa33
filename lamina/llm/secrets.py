"""Leaked credentials in texts, told from copied examples by who else has them.

Candidates are found by their shape.  Each candidate value is hashed and counted
over the whole corpus by distinct repository and owner: a value that many owners
have is an example copied from documentation, one that a single owner has looks
live.  Values that look live are then searched for wherever they stand without
the words that gave them away elsewhere.

Everything is DataFrame expressions: the corpus is read by built-in functions
and only candidate hashes are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.llm.texts import table
from lamina.session import new_run_dir

ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in the order in which spans that start together are listed, with pattern and least length.
#: The value's own length counts for assignments, the whole match for the others.
KINDS = (("assign", ASSIGN, 6), ("access", r"AKIA[A-Z0-9]+", 20), ("hex", r"[0-9a-f]{24,}", 24))
#: A long run of letters and digits: a secret only if the same value stands in a candidate of another kind and is owner-specific.
BARE = ("bare", r"[A-Za-z+/_.=-]*+[0-9][A-Za-z0-9+/_.=-]*+", 12)
#: The same value inside a longer run, as in ``AUTH=VALUE``, ``?key=VALUE`` or ``/path/VALUE``: the parts between a run's ``=``, ``/`` and dots.
PART = ("bare", r"[A-Za-z+_-]*+[0-9][A-Za-z0-9+_-]*+", 12)
#: Distinct owners or repositories from which on a value counts as a widely copied example.
EXAMPLE_OWNERS = 3

SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def spans(text: Column, kind: str, pattern: str, least: int, rank: int) -> Column:
    """Leftmost non-overlapping matches of a pattern with their places; code points, end exclusive.

    A match starts where the text before it ends: at the summed lengths of all
    earlier matches and of the gaps between them.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(2 if kind == "assign" else 0))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), values.alias("value"))
    none = F.array().cast(SPAN)

    def add(state: Column, piece: Column) -> Column:
        start = (state["at"] + F.length(piece["gap"])).cast("int")
        end = (start + F.coalesce(F.length(piece["whole"]), F.lit(0))).cast("int")
        found = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), piece["value"].alias("value"))).cast(SPAN)
        kept = F.when(F.length(piece["value"]) >= least, F.concat(state["found"], found)).otherwise(state["found"])
        return F.struct(end.alias("at"), kept.alias("found"))

    state = F.struct(F.lit(0).alias("at"), none.alias("found")).cast(f"struct<at:int,found:{SPAN}>")
    scanned = F.aggregate(pieces, state, lambda s, p: add(s, p).cast(f"struct<at:int,found:{SPAN}>"), lambda s: s["found"])
    return F.when(text.rlike(pattern), scanned).otherwise(none)


def suspect(text: Column) -> Column:
    """Whether a text can hold a candidate: cheap tests first, so that most texts never meet a pattern."""
    assign = (F.contains(text, F.lit("=")) | F.contains(text, F.lit(":"))) & text.rlike(ASSIGN)
    digits = text.rlike("[0-9]") & text.rlike(r"[A-Za-z0-9+/_.=-]{12}") & text.rlike(r"(?=[A-Za-z0-9+/_.=-]{12})[A-Za-z+/_.=-]*+[0-9]")
    return F.coalesce(assign | F.contains(text, F.lit("AKIA")) | digits | text.rlike(KINDS[2][1]), F.lit(False))


def listed(found: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def candidates(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """One row per document that can have a candidate: its spans by shape (``base``) and further long values (``bare``).

    ``_row`` tells rows apart that share a doc_id with another text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    by_kind = [spans(text, *kind, rank) for rank, kind in enumerate(KINDS)]
    found = docs.where(suspect(F.col("text"))).select(
        "doc_id", F.xxhash64("doc_id", "text").alias("_row"), F.col(repository).alias("_repository"), F.col(owner).alias("_owner"),
        F.array_sort(F.concat(*by_kind)).alias("base"), F.array_distinct(F.concat(*(spans(text, *loose, len(KINDS)) for loose in (BARE, PART)))).alias("bare"),
    )
    apart = F.filter("bare", lambda b: ~F.exists("base", lambda s: (s["start"] < b["end"]) & (b["start"] < s["end"])))
    return found.withColumn("bare", apart)


def ownership(found: DataFrame) -> DataFrame:
    """Per candidate value hash: distinct repositories and owners, and whether it is ``live`` or a copied example.

    Pairs of value and owner are made distinct before they are counted, so a
    value that a third of all documents have is no hot group.  A null owner or
    repository counts as one of its own.
    """
    uses = found.select("_repository", "_owner", F.explode("base").alias("s")).select(F.sha2(F.col("s.value"), 256).alias("value_hash"), "_repository", "_owner")
    pairs = uses.groupBy("value_hash", "_repository", "_owner").agg(F.count("*").alias("n"))
    known = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("\0"))
    counted = pairs.groupBy("value_hash").agg(
        F.count_distinct(known("_repository")).alias("n_repositories"), F.count_distinct(known("_owner")).alias("n_owners"), F.sum("n").alias("n_uses"),
    )
    return counted.withColumn("live", (F.col("n_owners") < EXAMPLE_OWNERS) & (F.col("n_repositories") < EXAMPLE_OWNERS))


def judged_spans(found: DataFrame) -> DataFrame:
    """Per row with candidates: the ``live`` and ``examples`` spans by shape and the ``added`` bare ones."""
    each = found.select("doc_id", "_row", F.explode(F.concat("base", "bare")).alias("s")).withColumn("value_hash", F.sha2(F.col("s.value"), 256))
    known = each.join(ownership(found), "value_hash").distinct()
    bare = F.col("s.kind") == BARE[0]
    return known.groupBy("doc_id", "_row").agg(
        F.array_sort(F.collect_list(F.when(F.col("live") & ~bare, F.col("s")))).alias("live"),
        F.array_sort(F.collect_list(F.when(~F.col("live") & ~bare, F.col("s")))).alias("examples"),
        F.array_sort(F.collect_list(F.when(F.col("live") & bare, F.col("s")))).alias("added"),
    )


def scan_secrets(docs: DataFrame, repository: str = "source", owner: str = "source") -> DataFrame:
    """Every row's spans: ``base`` by shape, ``live`` and ``examples`` among them, ``added`` by ownership.

    Null and empty texts have none.  Repeated rows are returned each.
    """
    found = candidates(docs, repository, owner)
    path = f"{new_run_dir(docs.sparkSession, 'secrets')}/candidates"
    found.write.parquet(path)
    some = docs.sparkSession.read.parquet(path)
    none = F.array().cast(SPAN)
    with_any = some.join(judged_spans(some), ["doc_id", "_row"], "left")
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("_row"))
    per_row = with_any.select("doc_id", "_row", "base", *(F.coalesce(c, none).alias(c) for c in ("live", "examples", "added"))).dropDuplicates(["doc_id", "_row"])
    return rows.join(per_row, ["doc_id", "_row"], "left").select(
        "doc_id", "_row", *(F.coalesce(c, none).alias(c) for c in ("base", "live", "examples", "added")),
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secret spans of every document: doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_live, n_examples."""
    scanned = scan_secrets(table(spark, root, "documents"))
    of_kind = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scanned.select(
        "doc_id", *(of_kind(kind) for kind, _, _ in KINDS), F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("base", "added"))).alias("spans"), F.size("live").alias("n_live"), F.size("examples").alias("n_examples"),
    )


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Documents with every live-looking secret masked; texts without one, and copied examples, stay as they are."""
    found = candidates(docs, "source", "source")
    path = f"{new_run_dir(docs.sparkSession, 'secrets')}/candidates"
    found.write.parquet(path)
    judged = judged_spans(docs.sparkSession.read.parquet(path))
    hidden = judged.select(F.col("_row").alias("row"), F.array_sort(F.concat("live", "added")).alias("hide")).where(F.size("hide") > 0).dropDuplicates(["row"])
    # Only texts with a candidate meet the spans; the others pass by without a shuffle.
    held = suspect(F.col("text"))
    text = F.col("doc.text")

    def cut(state: Column, s: Column) -> Column:
        out = F.when(s["start"] >= state["at"], F.concat(state["out"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit(mask))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.aggregate("hide", start, cut, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    met = docs.where(held).select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("row")).join(hidden, "row", "left")
    met = met.select("doc", F.when(F.col("hide").isNotNull(), masked).otherwise(text).alias("masked"))
    changes = {"text": F.col("masked"), "n_chars": F.when(F.col("masked") == text, F.col("doc")["n_chars"]).otherwise(F.length("masked"))} if "n_chars" in docs.columns else {"text": F.col("masked")}
    columns = [changes.get(f.name, F.col("doc")[f.name]).cast(f.dataType).alias(f.name) for f in docs.schema.fields]
    return docs.where(~held).union(met.select(*columns))
