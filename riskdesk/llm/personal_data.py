"""Find personal data and secrets in texts.

Four kinds have a fixed format that can be checked: e-mail and IP addresses, payment
cards and international phone numbers. Beyond these, generators propose anything that
looks remotely like a number to reach or to identify somebody, an address written
around the @ sign, or a secret. Boosted trees judge each proposal by its format and
the words before it, and a threshold calibrated for precision selects what to redact.

Everything runs as DataFrame expressions and MLlib trees.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskdesk.llm.common import materialise

# Each pattern starts only where a run of its characters starts and never gives characters
# back, so that long runs without a match are read once.
CHECKED = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROPOSED = {
    "number": r"(?<![0-9A-Za-z])\(?[0-9][0-9\x20()./-]{5,22}[0-9](?![0-9A-Za-z])",
    "handle": (r"(?i)(?<![a-z0-9._-])[a-z0-9._-]{2,40}(?: ?@ ?| ?[(\[] ?(?:at|@) ?[)\]] ?| at )[a-z0-9-]{2,40}"
               r"(?:\.| ?[(\[] ?dot ?[)\]] ?| dot )[a-z]{2,10}(?![a-z])"),
    "secret": r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}+={0,2}(?![A-Za-z0-9_+/=-])",
}
KINDS = (*CHECKED, *PROPOSED)
EXAMPLES = 6000
PRECISION = 0.99

#: Set around each match; a text that holds it gets the next character instead.
_MARK = "\ue000"
_BYTE = "(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

#: Words before personal data, by what they announce.
_CUES = {
    "reach": "phone|tel|call|fax|mobile|cell|contact|whatsapp",
    "write": "mail|write|contact|reach",
    "identify": "ssn|social security|passport|account|iban|licen[cs]e no|tax id|card",
    "unlock": "token|key|secret|password|passwd|pwd|bearer|credential",
    "count": "page|isbn|version|order|invoice|total|between|years?|from|figure|table|commit|sha|hash|checksum",
}
#: Made-up examples: personal or not, what stands before, and the value. # is a digit,
#: x a hexadecimal digit, w a letter and W a capital letter or digit.
_EXAMPLES = (
    (1, "call me on ", "(###) ###-####"), (1, "phone: ", "###-###-####"), (1, "tel ", "0## #### ####"),
    (1, "mobile ", "0#### ######"), (1, "fax ", "###.###.####"), (1, "", "(###) ###-####"),
    (1, "ssn ", "###-##-####"), (1, "social security number ", "### ## ####"), (1, "account ", "##########"),
    (1, "passport ", "#########"), (1, "write to ", "wwww.wwww at wwwwww dot com"),
    (1, "email ", "wwwww [at] wwwwwww [dot] org"), (1, "mail ", "wwwwww(at)wwwww.net"),
    (1, "token = \"", "xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx"), (1, "api_key=", "WWWWWWWWWWWWWWWWWWWWWWWW"),
    (1, "secret: ", "xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx"), (1, "password ", "WwWw#wWwW#wW#WwWw"),
    (0, "pages ", "### - ####"), (0, "between ", "19## - 20##"), (0, "isbn ", "###-#-##-######-#"), (0, "on ", "20##-##-##"),
    (0, "on ", "##/##/20##"), (0, "version ", "#.#.#.#####"), (0, "and ", "#.#.#.###"), (0, "", "##.##.#.##"), (0, "order ", "##########"), (0, "", "################"),
    (0, "total ", "### ### ###"), (0, "", "##########"), (0, "the ", "################"), (0, "invoice ", "########"),
    (0, "", "### ### ###"), (0, "we met at ", "wwww at wwwwww. ww"), (0, "they ", "wwwww at www. wwwww"),
    (0, "the ", "wwww at wwwwwww.wwww"), (0, "", "wwwwwwwwwwwwwwwwwwwwwww"), (0, "see ", "wwwwww-wwww-wwwwww-wwww"),
    (0, "", "wwwwwww/wwwwwww/wwwwwwwww"), (0, "commit ", "xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx"),
    (0, "sha ", "xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx"), (0, "", "wwwwwwwwwwww_wwwwwwwww"), (0, "figure ", "## ## ## ##"),
)


def _valid(kind: Column, value: Column) -> Column:
    """Whether a match of a checked kind holds up; proposals are judged later."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (F.when(kind == "ip", value.rlike(rf"^0*{_BYTE}(?:\.0*{_BYTE}){{3}}$"))
            .when(kind == "card", F.length(digits).between(16, 19) & F.call_function("luhn_check", digits))
            .when(kind == "phone", F.length(digits).between(8, 15)).otherwise(True))


def _matches(docs: DataFrame) -> DataFrame:
    """Every match of every pattern: kind, start, end (code points), the text before it and its own."""
    text = F.col("text")
    docs = docs.select("doc_id", F.xxhash64("text").alias("version"), F.replace(
        F.coalesce(text, F.lit("")), F.lit(_MARK), F.lit("\ue001")).alias("text")).select(
        "*", text.rlike("[0-9]").alias("digit"), text.contains("@").alias("at"), text.contains("+").alias("plus"),
        text.rlike(r"(?i)[ (\[]at[ )\]]").alias("said_at"))
    # A pattern is only tried on texts that have a character it can't do without.
    needed = {"email": F.col("at"), "phone": F.col("plus"), "handle": F.col("at") | F.col("said_at"), "secret": F.lit(True)}

    def cut(kind: str, pattern: str) -> Column:
        parts = F.split(F.regexp_replace(text, pattern, f"{_MARK}$0{_MARK}"), _MARK)
        return F.struct(F.lit(kind).alias("kind"), F.when(needed.get(kind, F.col("digit")), parts).alias("parts"))

    found = docs.select("doc_id", "version", F.explode(
        F.array(*[cut(k, p) for k, p in (CHECKED | PROPOSED).items()])).alias("cut")).where(F.size("cut.parts") > 1)
    parts = F.col("cut.parts")
    found = found.select("doc_id", "version", "cut.kind", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts) - 3, F.lit(2)), lambda i: F.struct(
            i.alias("nth"), F.length(parts[i]).alias("gap"), F.right(parts[i], F.lit(32)).alias("before"),
            parts[i + 1].alias("value")))).alias("m")).select("doc_id", "version", "kind", "m.*")
    found = found.dropDuplicates(["doc_id", "version", "kind", "nth"])  # repeated rows
    upto = Window.partitionBy("doc_id", "version", "kind").orderBy("nth")
    end = F.sum(F.col("gap") + F.length("value")).over(upto)
    return found.select("doc_id", "version", "kind", (end - F.length("value")).alias("start"), end.alias("end"),
                        "before", "value").where(_valid(F.col("kind"), F.col("value")))


def _features(before: Column, value: Column) -> Column:
    """Format and context of a proposal, as a vector."""
    def count(characters: str) -> Column:
        return F.length(F.regexp_replace(value, f"[^{characters}]", ""))

    near = F.lower(before)
    formats = [F.length(value), count("0-9"), count("A-Z"), count("a-z"), count("a-f"), count("g-zG-Z"), count(" "),
               count("-"), count("./"), count("(\\["), count("@"), F.size(F.split(value, "[^0-9]+")),
               value.rlike(r"^\(?[0-9]{3}\)?[ .-]"), value.rlike("[0-9]{4}$"), value.rlike("[0-9][A-Za-z]+[0-9]"),
               value.rlike(r"(?i)[(\[](?:at|dot|@)[)\]]| dot ")]
    context = [near.rlike(rf"\b(?:{words})") for words in _CUES.values()] + [before.rlike("[=:\"'] ?$")]
    return array_to_vector(F.array(*[x.cast("double") for x in formats + context]))


def train_judge(spark: SparkSession, examples: int = EXAMPLES,
                precision: float = PRECISION) -> tuple[GBTClassificationModel, float]:
    """Fit the trees to ``examples`` rows filled in from the example formats.

    A quarter of the rows is held out. The threshold is the lowest probability, in
    steps of 0.05, above which at least ``precision`` of those are personal.
    """
    formats = F.array(*[F.struct(F.lit(float(y)).alias("label"), F.lit(b).alias("before"), F.lit(v).alias("format"))
                        for y, b, v in _EXAMPLES])
    rows = spark.range(0, examples, 1, 4).select(
        "id", formats[F.pmod("id", F.lit(len(_EXAMPLES))).cast("int")].alias("e")).select("id", "e.*")

    def drawn(symbols: str, i: Column) -> Column:
        at = F.pmod(F.xxhash64("id", i), F.lit(len(symbols))).cast("int")
        return F.substring(F.lit(symbols), at + 1, F.lit(1))

    digits, letters = "0123456789", "abcdefghijklmnopqrstuvwxyz"
    value = F.array_join(F.transform(F.split("format", ""), lambda c, i: F.when(c == "#", drawn(digits, i)).when(
        c == "x", drawn(digits + "abcdef", i)).when(c == "w", drawn(letters, i)).when(
        c == "W", drawn(digits + letters.upper(), i)).otherwise(c)), "")
    rows = rows.select("id", "label", _features(F.col("before"), value).alias("features")).cache()
    test = F.pmod(F.xxhash64("id"), F.lit(4)) == 0
    model = GBTClassifier(maxIter=12, maxDepth=4, seed=5).fit(rows.where(~test))
    judged = model.transform(rows.where(test)).select("label", vector_to_array("probability")[1].alias("p"))
    steps = [0.5 + i / 20 for i in range(10)]
    reached = judged.agg(*[F.avg(F.when(F.col("p") >= s, F.col("label"))) for s in steps]).first()
    rows.unpersist()
    return model, next((s for s, share in zip(steps, reached) if share and share >= precision), steps[-1])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every text; one row for each row of ``docs`` (doc_id, text).

    Returns doc_id and spans: kind, start and end (code points, end exclusive), by kind in
    the order of ``KINDS``, then start. Spans of a checked kind don't overlap each other.
    A proposal counts if the trees find it likely enough and it doesn't overlap a checked
    span. Null and empty texts have no spans, repeated rows all have theirs.
    """
    model, threshold = train_judge(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = materialise(_matches(docs), "personal_data/matches")
    checked = found.where(F.col("kind").isin(*CHECKED))
    judged = model.transform(found.where(F.col("kind").isin(*PROPOSED)).withColumn(
        "features", _features(F.col("before"), F.col("value"))))
    likely = judged.where(vector_to_array("probability")[1] >= threshold)
    order = reduce(lambda x, k: x.when(F.col("kind") == k, KINDS.index(k)), KINDS[1:], F.when(F.col("kind") == KINDS[0], 0))
    span = F.struct(order.alias("order"), "start", "end", "kind")
    columns = ["doc_id", "version"]
    spans = checked.select(*columns, span.alias("span")).unionByName(likely.select(*columns, span.alias("span")))
    spans = spans.groupBy(*columns).agg(F.sort_array(F.collect_list("span")).alias("spans"))
    first = len(CHECKED)
    fixed = F.filter("spans", lambda s: s["order"] < first)
    kept = F.filter("spans", lambda s: (s["order"] < first) | ~F.exists(
        fixed, lambda c: (c["start"] < s["end"]) & (s["start"] < c["end"])))
    rows = docs.select("doc_id", F.xxhash64("text").alias("version")).alias("r")
    spans = spans.select(*columns, kept.alias("spans")).alias("s")
    return rows.join(spans, F.expr("r.doc_id <=> s.doc_id AND r.version = s.version"), "left").select(
        "r.doc_id", F.transform(F.coalesce("spans", F.array()), lambda s: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))
