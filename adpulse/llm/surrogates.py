"""Replace personal data in texts by keyed surrogates of the same kind and form.

Everything is a column expression. Numbers go through a keyed permutation of
their digits, so two numbers never get the same surrogate. Names and mail
addresses get invented words; where two of them meet in one word, a check over
all entities tells them apart. One entity has one surrogate in all texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

#: Forms of address by gender; the name that follows one is replaced.
WOMEN = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Госпожа")
MEN = ("Mr", "Herr", "Monsieur", "Señor", "Господин")
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: One word of a name, and a name of up to four words with particles such as "van der" between them.
_WORD = r"\p{Lu}\p{L}+(?:['’-]\p{L}+)*"
_FULL = rf"{_WORD}(?: (?:(?:van|von|de|der|den|di|da|del|la|le|du) ){{0,2}}{_WORD}){{0,3}}"
KINDS = {
    "email": r"(?<![\p{L}\d._%+-])[\p{L}\d._%+-]++@[\p{L}\d-]+(?:\.[\p{L}\d-]+)+",
    "card": r"(?<!\d)(?:\d{16}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|3[47]\d{2}(?:\d{11}| \d{6} \d{5}|-\d{6}-\d{5}))(?!\d)",
    "phone": r"(?=[+(\d])(?<![\d.+])(?:(?:\+?\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
             r"|\+(?=(?:[ ()-]{0,2}\d){8})(?:\d{8,15}|\d{1,3}[ -]?(?:\(\d{1,5}\)|(?<=[ -])\d{1,12})(?:[ -]\d{2,8}){0,5})"
             r"|\(?0\d{1,4}(?:\) ?|[ /-])\d{5,8})(?!\d|\.\d)",
    "address": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\d|\.\d)",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9A-Fa-f]{40}|[0-9A-Fa-f]{64})(?![0-9A-Za-z])",
    "access key": r"(?<![0-9A-Za-z])A[KS]IA[0-9A-Z]{16}(?![0-9A-Za-z])",
    "name": r"(?<!\p{L})(?:" + "|".join(WOMEN + MEN) + r")\.? " + _FULL,
}
PATTERN = "|".join(KINDS.values())
_TITLED = f"^(?:{KINDS['name']})$"
_HEX = "0123456789abcdef"
#: Country codes of phone numbers: those of one and of two digits; all others have three.
_COUNTRY = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"


def _hash(key: str, *parts: Column) -> Column:
    """Hexadecimal digits that only the key's holder can compute."""
    inner = F.sha2(F.concat_ws("\x1f", F.lit(key), *parts), 256)
    return F.sha2(F.concat(F.lit(key), inner), 256)


def _shift(key: str, number: Column, turn: int) -> Column:
    digits = F.substring(_hash(key, F.lit(str(turn)), number.cast("string")), 1, 12)
    return F.conv(digits, 16, 10).cast("long")


def _permuted(key: str, left: Column, right: Column, left_size: int, right_size: int) -> tuple[Column, Column]:
    """A keyed permutation of number pairs below the two sizes, in four alternating rounds."""
    for turn in (0, 2):
        left = (left + _shift(key, right, turn)) % left_size
        right = (right + _shift(key, left, turn + 1)) % right_size
    return left, right


def _number(entity: Column, pattern: str, group: int = 1) -> Column:
    return F.regexp_extract(entity, pattern, group).cast("long")


def _regrouped(table: DataFrame, key: str) -> DataFrame:
    """Add ``number``: the entity with its digits permuted and all else, also a phone's country code, in place.

    Each step is a column of its own, so it is worked out once for an entity.
    """
    number = F.col("kind").isin("phone", "card")
    code = F.when(F.col("kind") == "phone", F.regexp_extract("entity", _COUNTRY, 0)).otherwise("")
    table = table.withColumn("start", F.when(number, code))
    table = table.withColumn("rest", F.expr("substring(entity, length(start) + 1)"))
    table = table.withColumn("digits", F.regexp_replace("rest", r"\D", ""))
    table = table.withColumn("half", F.floor(F.length("digits") / 2).cast("int"))
    table = table.withColumns({"left": F.expr("cast(substring(digits, 1, half) as long)"),
                               "right": F.expr("cast(substring(digits, half + 1) as long)")})
    widths = {"left": F.col("half"), "right": F.length("digits") - F.col("half")}
    sizes = {side: F.pow(F.lit(10), width).cast("long") for side, width in widths.items()}
    for turn, (side, other) in enumerate((("left", "right"), ("right", "left")) * 2):
        table = table.withColumn(side, (F.col(side) + _shift(key, F.col(other), turn)) % sizes[side])
    table = table.withColumn("new", F.concat(*(F.lpad(F.col(side).cast("string"), width, F.lit("0"))
                                               for side, width in widths.items())))
    filled = F.transform(F.split("rest", r"\d", -1), lambda between, k: F.concat(
        between, F.substring("new", k + 1, F.lit(1))))
    return table.withColumn("number", F.concat("start", F.array_join(filled, "")))


def _word(code: Column, consonants: str, vowels: str) -> Column:
    """Five invented syllables from hexadecimal digits."""
    return F.concat(*(F.translate(F.substring(code, 2 * k + 1 + side, 1), _HEX, letters)
                      for k in range(5) for side, letters in enumerate((consonants, vowels))))


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """(entity, surrogate) for the distinct values of a column ``entity``; names come word by word, without title."""
    entity = F.col("entity")
    kind = F.lit("name")
    for name, pattern in reversed(KINDS.items()):
        kind = F.when(entity.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    woman = entity.rlike("(?:ва|на|ая)$")
    cyrillic = entity.rlike(r"^\p{IsCyrillic}+(?:['’-]\p{IsCyrillic}+)*$")
    same = F.when(F.col("kind").isin("secret", "email"), F.lower(entity)).otherwise(entity)
    code = _hash(key, same)
    latin = _word(code, "bdfghklmnprstvwz", "aeiouaeiouaeioua")
    slavic = _word(code, "бвгдзклмнпрстфхч", "аеиоуаеиоуаеиоуа")
    stem = F.when((F.col("kind") == "name") & cyrillic, slavic).otherwise(latin)
    table = (entities.select("entity").distinct().withColumn("kind", kind)
             .withColumn("stem", F.when(F.col("kind").isin("name", "email"), stem).otherwise(entity)))
    turn = F.dense_rank().over(Window.partitionBy("kind", "stem").orderBy(same)) - 1
    table = table.withColumn("turn", F.when(turn > 0, turn.cast("string")).otherwise(""))
    ending = (F.when(cyrillic & woman, "ова").when(cyrillic, "ов").otherwise("n"))
    letters = F.when(cyrillic, F.translate("turn", "0123456789", "бвгдзклмнп")).otherwise(
        F.translate("turn", "0123456789", "bdfghklmnp"))
    octets = r"^(\d+)\.(\d+)\.(\d+)\.(\d+)$"
    high, low = _permuted(key, _number(entity, octets) * 256 + _number(entity, octets, 2),
                          _number(entity, octets, 3) * 256 + _number(entity, octets, 4), 1 << 16, 1 << 16)
    address = F.concat_ws(".", F.shiftright(high, 8), high % 256, F.shiftright(low, 8), low % 256)
    secret = F.substring(code, F.lit(1), F.length(entity))
    access = F.concat(F.substring(entity, 1, 4), F.translate(F.substring(code, 1, 16), _HEX, "ABCDEFGHJKLMNPQR"))
    surrogate = (F.when(F.col("kind") == "email", F.concat("stem", "turn", F.lit("@example.org")))
                 .when(F.col("kind") == "name", F.initcap(F.concat("stem", letters, ending)))
                 .when(F.col("kind") == "phone", F.col("number")).when(F.col("kind") == "address", address)
                 .when(F.col("kind") == "card", F.col("number")).when(F.col("kind") == "access key", access)
                 .when(entity == F.lower(entity), secret).otherwise(F.upper(secret)))
    return _regrouped(table, key).select("entity", surrogate.alias("surrogate"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """For each row of ``docs``: doc_id, text with surrogates, n_replaced.

    Finds mail addresses, phone and card numbers, network addresses, secret
    tokens and names after a form of address. Each word of such a name has one
    surrogate, whatever the title, also where it stands alone in the same text. So
    have a mail address in any case and an international number in any grouping.
    Null texts stay null with nothing replaced. Rows may repeat an id or lack
    it. Other columns are not read.
    """
    rows = docs.select("doc_id", "text")
    entities = F.regexp_extract_all("text", F.lit(f"({PATTERN})"), F.lit(0))
    words = F.transform(entities, lambda e: F.when(e.rlike(_TITLED), F.filter(
        F.slice(F.split(e, " "), F.lit(2), F.length(e)), lambda word: word.rlike(r"^\p{Lu}"))).otherwise(F.array(e)))
    found = rows.select("doc_id", F.explode(F.flatten(words)).alias("entity")).distinct()
    known = (found.join(surrogate_table(found, key), "entity").groupBy("doc_id")
             .agg(F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("known"),
                  F.array_sort(F.collect_list(F.when(F.col("entity").rlike(f"^{_WORD}$"), F.col("entity"))),
                               lambda a, b: F.length(b) - F.length(a)).alias("names")))
    joined = rows.alias("d").join(known.alias("k"), F.col("d.doc_id").eqNullSafe(F.col("k.doc_id")), "left")
    pattern = F.when(F.size("names") > 0, F.concat(
        F.lit(PATTERN + r"|(?<!\p{L})(?:"), F.array_join("names", "|"), F.lit(r")(?!\p{L})"))).otherwise(PATTERN)
    joined = joined.select("d.doc_id", "text", "known", pattern.alias("pattern")).withColumn("entities", F.when(
        F.col("known").isNotNull(), F.regexp_extract_all("text", F.concat(F.lit("("), "pattern", F.lit(")")), F.lit(0))))

    def surrogate(entity: Column) -> Column:
        by_word = F.transform(F.split(entity, " "), lambda word: F.coalesce(F.element_at("known", word), word))
        return F.coalesce(F.element_at("known", entity), F.array_join(by_word, " "))

    pieces = F.zip_with(F.split("text", F.col("pattern"), -1), "entities", lambda piece, entity: F.concat(
        piece, F.coalesce(surrogate(entity), F.lit(""))))
    return joined.select("doc_id", F.when(F.col("known").isNull(), F.col("text")).otherwise(
        F.array_join(pieces, "")).alias("text"),
        F.coalesce(F.size("entities"), F.lit(0)).cast("long").alias("n_replaced"))


def clean_documents(spark: SparkSession, data_dir: str, key: str = "change-me") -> DataFrame:
    """All documents with personal data replaced; pass a secret ``key`` for real use."""
    return replace_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"), key)
