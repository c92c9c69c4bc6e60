"""Secret scan that links the parts of a credential.

Three kinds of strings are findings on their own: an assignment to a name such
as ``password``, an access identifier, and a long hexadecimal string. Weaker
candidates are findings only together with the parts that make them usable,
within ``SCOPE`` characters: an account name needs a secret, an unlabelled
high-variety token needs an identifier, and an endpoint needs both. So an
address or a long token alone is left alone.

A document's strings become rows in order of position, and running windows give
each the nearest identifier and secret on both sides. The work is linear in the
number of strings, and text itself is never shuffled.

Defined cases: null is the empty text, which has no findings; positions count
code points, and ends are exclusive; of overlapping findings all are reported,
but for weak candidates that overlap an earlier strong finding; repeated rows
are scanned and returned as often as they occur.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirefunnel.llm.common import durable
from hirefunnel.operators.joins import join_lookup

SCOPE = 300
BLOCK_CHARS = 4096  # of a text that is put together again after masking
VALUE = r"""["']?\x20*[:=]\x20*["']?"""
# kind, pattern, and the group that must have at least so many characters
KINDS = [
    ("assign", rf"((?i:password|passwd|secret|token|api_?key)){VALUE}([A-Za-z0-9+/_.=-]+)", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    ("account", rf"(?i:access_?key_?id|client_?id|account|user(?:name)?|login){VALUE}([A-Za-z0-9@._+-]+)", 1, 4),
    ("opaque", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{32})(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]+", 0, 32),
    ("endpoint", r"(?i:https?|postgres(?:ql)?|mysql|mongodb|redis|amqps?|s3)://[^\s\x22'<>]+", 0, 10),
]
STRONG = 3  # the first kinds are findings on their own
IDENTIFIERS = ("access", "account")
SECRETS = ("assign", "hex", "opaque")


def matches(text: Column, number: int) -> Column:
    """The kind's matches in order: characters since the last match, own length, and whether it is long enough.

    Splitting at the pattern gives the text between the matches, so positions
    follow from lengths alone.
    """
    _, pattern, group, least = KINDS[number]
    lengths = lambda strings: F.transform(strings, F.length)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    measured = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    gaps = F.slice(lengths(F.split(text, pattern, -1)), 1, F.size(found))
    rows = F.transform(
        F.arrays_zip(gaps.alias("gap"), lengths(found).alias("length"), F.transform(measured, lambda m: F.length(m) >= least).alias("ok")),
        lambda m, i: F.struct(F.lit(number).alias("kind"), i.alias("i"), m["gap"].alias("gap"), m["length"].alias("length"), m["ok"].alias("ok")),
    )
    return F.when(F.regexp_instr(text, F.lit(pattern)) > 0, rows).otherwise(F.array().cast("array<struct<kind:int,i:int,gap:int,length:int,ok:boolean>>"))


def candidates(docs: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """A row per candidate string with ``row``, ``kind``, ``start``, ``end``; one with a null kind for documents without any."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(*keep, F.monotonically_increasing_id().alias("row"), *[matches(text, n).alias(f"kind_{n}") for n in range(len(KINDS))])
    rows = found.select(*keep, "row", F.explode_outer(F.concat(*[f"kind_{n}" for n in range(len(KINDS))])).alias("m")).select(*keep, "row", "m.*")
    before = Window.partitionBy("row", "kind").orderBy("i")
    # Dealt out by row alone, every later window and group finds its rows together.
    rows = rows.repartition(F.col("row")).withColumn("end", F.sum(F.col("gap") + F.col("length")).over(before))
    too_short = F.col("kind").isNotNull() & ~F.col("ok")
    empty = {c: F.when(~too_short, F.col(c)) for c in ("kind", "end", "length")}
    return rows.withColumns(empty).select(*keep, "row", "kind", (F.col("end") - F.col("length")).alias("start"), "end")


def link_parts(rows: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Adds ``reported``: whether the candidate is a finding, alone or with complementary parts in scope."""
    number = {name: n for n, (name, *_) in enumerate(KINDS)}
    is_id = F.col("kind").isin([number[k] for k in IDENTIFIERS])
    is_secret = F.col("kind").isin([number[k] for k in SECRETS])
    strong = F.col("kind") < STRONG
    earlier = Window.partitionBy("row").orderBy("start", "kind", "end").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("kind"), F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    near = lambda part: F.coalesce(F.col("start") - F.max(F.when(part, F.col("end"))).over(earlier) <= scope, F.lit(False)) | F.coalesce(
        F.min(F.when(part, F.col("start"))).over(later) - F.col("end") <= scope, F.lit(False)
    )
    rows = rows.withColumns(
        {"near_id": near(is_id), "near_secret": near(is_secret), "covered": F.coalesce(F.max(F.when(strong, F.col("end"))).over(earlier) > F.col("start"), F.lit(False))}
    )
    name = lambda kind: F.col("kind") == number[kind]
    linked = (name("account") & F.col("near_secret")) | (name("opaque") & F.col("near_id")) | (name("endpoint") & F.col("near_id") & F.col("near_secret"))
    return rows.withColumn("reported", strong | (linked & ~F.col("covered")))


def scan_credentials(docs: DataFrame, keep: list[str], text_col="text", scope: int = SCOPE) -> DataFrame:
    """The columns ``keep`` of every document and its ``findings`` by position: start, kind number, end, kind."""
    names = F.array(*[F.lit(k) for k, *_ in KINDS])
    finding = F.when(F.col("reported"), F.struct("start", "kind", "end", F.get(names, F.col("kind")).alias("name")))
    linked = link_parts(candidates(docs, text_col, keep), scope)
    return linked.groupBy("row").agg(*[F.first(c).alias(c) for c in keep], F.array_sort(F.collect_list(finding)).alias("findings")).drop("row")


def as_text(findings: Column) -> Column:
    """Findings as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["name"], f["start"], f["end"])), ",")


def credential_summary(docs: DataFrame, id_col="doc_id") -> DataFrame:
    """Per document: numbers of strong findings, their digest, and all findings as text."""
    count = lambda n: F.size(F.filter("findings", lambda f: f["kind"] == n)).cast("long")
    return scan_credentials(docs, [id_col]).select(
        id_col,
        *[count(n).alias(f"n_{KINDS[n][0]}") for n in range(STRONG)],
        F.sha2(as_text(F.filter("findings", lambda f: f["kind"] < STRONG)), 256).alias("base_sha256"),
        as_text(F.col("findings")).alias("spans"),
    )


def merged_spans(found: DataFrame) -> DataFrame:
    """``start`` and ``end`` of each text's findings, overlapping ones as one; texts are named by ``digest``."""
    spans = found.select("digest", F.explode("findings").alias("f")).select("digest", "f.start", "f.end")
    in_order = Window.partitionBy("digest").orderBy("start", "end")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") >= before, F.lit(True)).cast("long")
    numbered = spans.withColumn("opens", opens).withColumn("number", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("digest", "number").agg(F.min("start").alias("start"), F.max("end").alias("end"))


def masked_texts(texts: DataFrame, spans: DataFrame, mask: str) -> DataFrame:
    """``digest`` and ``masked`` of each text with its spans replaced.

    Texts are cut into blocks once and put together once, so the work is linear
    even where a text is full of findings.
    """
    blocks = texts.select("digest", F.posexplode(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))).alias("block", "part"))
    each = F.explode(F.sequence(F.expr(f"start div {BLOCK_CHARS}"), F.expr(f"(end - 1) div {BLOCK_CHARS}")).cast("array<int>"))
    within = lambda place: (F.col(place) - F.col("block") * BLOCK_CHARS).cast("int")
    cut = F.struct(F.greatest(within("start"), F.lit(0)).alias("start"), F.least(within("end"), F.lit(BLOCK_CHARS)).alias("end"), (within("start") >= 0).alias("opens"))
    cuts = spans.withColumn("block", each).groupBy("digest", "block").agg(F.array_sort(F.collect_list(cut)).alias("cuts"))
    begin = F.struct(F.lit("").alias("kept"), F.lit(0).alias("at"))
    between = lambda a, b: F.substring(F.col("part"), a + 1, b - a)
    masked = F.aggregate(
        "cuts",
        begin,
        lambda s, c: F.struct(F.concat(s["kept"], between(s["at"], c["start"]), F.when(c["opens"], mask).otherwise("")).alias("kept"), c["end"].alias("at")),
        lambda s: F.concat(s["kept"], between(s["at"], F.lit(BLOCK_CHARS))),
    )
    done = blocks.join(cuts, ["digest", "block"], "left").withColumn("part", F.when(F.col("cuts").isNull(), F.col("part")).otherwise(masked))
    together = F.array_sort(F.collect_list(F.struct("block", "part")))
    return done.groupBy("digest").agg(F.array_join(F.transform(together, lambda b: b["part"]), "").alias("masked"))


def redact_credentials(docs: DataFrame, text_col="text", mask="[secret]") -> DataFrame:
    """``docs`` with every finding in its text replaced by ``mask``; overlapping findings become one.

    Findings are matched to documents by the text's digest, once per distinct
    text, so neither ids nor repeated rows matter. Only texts with findings move.
    """
    digest = F.md5(text_col)
    scanned = scan_credentials(docs.select(text_col, digest.alias("digest")), ["digest"], text_col).where(F.size("findings") > 0)
    found = durable(scanned.groupBy("digest").agg(F.min("findings").alias("findings")))
    rows = docs.select(F.struct("*").alias("doc"), digest.alias("digest"))
    marked = join_lookup(rows, found.select("digest", F.lit(True).alias("found")), "digest")
    touched = marked.where("found")
    texts = touched.groupBy("digest").agg(F.min(F.col("doc")[text_col]).alias("text"))
    masked = touched.join(masked_texts(texts, merged_spans(found), mask), "digest")
    replaced = masked.select(F.col("doc").withField(f"`{text_col}`", F.col("masked")).alias("doc"))
    return marked.where("found IS NULL").select("doc").union(replaced).select("doc.*")
