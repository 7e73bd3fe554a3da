"""Surrogates for personal data: keyed replacements of the same type, gender, script and format.

Everything here is a Spark expression. One pattern finds the entities of a text. Each consists of
parts (a first name, a family name, or an e-mail address, phone, card, IP address or secret as a
whole). Surrogates are drawn for what a part means, not for how it is written: letter case, the
separators of a number and a country code don't matter. So all mentions of one person or number
still belong together, and each keeps its own format. Names are found by a title or a common first
name before them, and then also where they stand alone in the same text. The distinct parts of all
texts are checked for surrogates that coincide with each other or with real values; those few are
drawn anew until all differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmhouse.session import materialize

MALE = "Mr Herr Monsieur Señor Sr Господин".split()
FEMALE = "Mrs Ms Miss Frau Madame Mme Señora Sra Госпожа".split()
TITLE = rf"(?:{'|'.join(MALE + FEMALE)})\.? "
#: Hyphens and apostrophes belong to a name only within it, and a genitive 's never does.
NAME = r"\p{Lu}(?:\p{L}|(?!'s(?!\p{L}))['-](?=\p{L}))+"
TITLED_NAME = rf"(?<!\p{{L}}){TITLE}{NAME}(?: {NAME})?"
#: Common first names that are hardly ever anything else; with a family name they need no title.
MEN = (
    "Alexander Andrew Anthony Benjamin Brian Christopher Daniel Edward Eric Frank Gary George Jack Jacob James Jason Jeffrey John "
    "Joseph Joshua Kevin Matthew Michael Nicholas Patrick Peter Richard Robert Ronald Stephen Steven Thomas Timothy William "
    "Andreas Hans Jürgen Klaus Stefan Wolfgang François Jacques Jean Philippe Pierre Antonio Carlos Francisco José Juan Luis Manuel "
    "Miguel Pedro Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей"
).split()
WOMEN = (
    "Amanda Amy Angela Anna Barbara Deborah Donna Elizabeth Emily Emma Jennifer Jessica Karen Kimberly Laura Linda Lisa Margaret Mary "
    "Michelle Nancy Patricia Rebecca Sandra Sarah Stephanie Susan Claudia Monika Petra Sabine Ursula Françoise Isabelle Nathalie "
    "Sylvie Ana Carmen Isabel Josefa María Анна Екатерина Елена Мария Наталья Ольга Татьяна"
).split()
PLACE = "Street|Road|Avenue|Lane|Square|Park|Bridge|Island|River|Lake|County|Airport|Station|University|College|School|Hospital|Museum"
FIRST_NAME = rf"(?<![\p{{L}}\p{{N}}]|\p{{L}}['-])(?=\p{{Lu}})(?:{'|'.join(MEN + WOMEN)})(?:-\p{{Lu}}\p{{L}}+)? (?=\p{{Lu}})"
KNOWN_NAME = rf"{FIRST_NAME}(?!(?:{PLACE})(?!\p{{L}})){NAME}"
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[\w-]+(?:\.[\w-]+)*\.\p{L}{2,}"
GROUPED_PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}(?!\w)"
#: A plus or 00, the country code, and as many digits as the country's numbers have, grouped in any way.
DIGIT = r"[ ./()-]{0,2}\d"
WORLD_PHONE = (
    r"(?<![\w+])(?:\+|00(?=[1-9]\d{0,2}[ ./(-]|3[34]\d{9}(?!\d)|49\d{9,11}(?!\d)))"
    rf"(?:1(?:{DIGIT}){{10}}|3[34](?: ?\(0\))?(?:{DIGIT}){{9}}|49(?: ?\(0\))?(?:{DIGIT}){{7,11}}|[2-9](?:{DIGIT}){{7,13}})(?!\w)"
)
#: Numbers as written within a country; a further group before or after them marks a list or a large number.
NATIONAL_PHONE = "|".join([
    r"[2-9]\d\d [2-9]\d\d[ -]\d{4}", r"[2-9]\d\d[2-9]\d{6}",  # North America
    r"0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})",  # France
    r"[6-9]\d\d[ -]\d{3}[ -](?!000)\d{3}", r"[6-9]\d\d(?: \d\d){3}", r"9\d \d{3} \d\d \d\d", r"[6-9]\d{8}",  # Spain
    r"(?:0[1-9]\d{1,3}[ /-]|\(0[1-9]\d{1,3}\) ?)(?:\d{5,8}|\d{3,4}(?:[ -]\d{2,4}){1,2})", r"0[1-9]\d{7,10}",  # Germany
])
PHONE = rf"{GROUPED_PHONE}|{WORLD_PHONE}|(?<![\w+]|\d[ .,/-])(?:{NATIONAL_PHONE})(?!\w|[.,]\d| \d{{3}})"
#: Country code and trunk zero, which a surrogate keeps; the digits after them tell whose number it is.
PHONE_PREFIX = (
    r"^(?:(?:\+|00)(?:\d{1,3}(?=[ ./(-])|[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}))?\D*0?"
)
CARD = r"(?<![\w.-])(?:4\d{3}|5[1-5]\d\d|2[2-7]\d\d|6(?:011|5\d\d))(?:[ -]?\d{4}){3}(?![\w-])"
IP = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"
SECRET = r"(?<![\w])(?=\p{L}*\d)[0-9a-fA-F]{32,}(?!\w)"
ENTITY = "|".join([EMAIL, PHONE, CARD, IP, SECRET, TITLED_NAME, KNOWN_NAME])
#: A text without any of these has no entity, and the slower patterns are not tried.
HINT = rf"@|\d{{3}}|\+\d|\d\d[ .-]\d\d|\.\d+\.|[0-9a-fA-F]{{32}}|{TITLE}\p{{Lu}}|{FIRST_NAME}"

#: First names by script and gender, and syllables that make up family names.
FIRST_NAMES = {
    ("latin", "male"): "Adam Boris Carl David Emil Felix Georg Henry Ivan Jonas Karl Leon Martin Noel Oscar Paul".split(),
    ("latin", "female"): "Alice Bella Clara Diana Elena Frida Grace Helen Irene Julia Karin Laura Maria Nora Olivia Paula".split(),
    ("cyrillic", "male"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег Павел Роман Семён Юрий".split(),
    ("cyrillic", "female"): "Алла Вера Галина Дарья Елена Жанна Зоя Инна Ксения Лидия Мария Нина Ольга Раиса Софья Юлия".split(),
}
SYLLABLES = {
    "latin": "ba be bo da de do fa fe ga go ha he ka ko la le li lo ma me mo na ne no ra re ro sa so ta te vo".split(),
    "cyrillic": "ба бе бо ва ве га го да де до жа за зо ка ко ла ле ли ло ма ме мо на не но ра ре ро са со та те".split(),
}


PARTS = "array<struct<kind:string,value:string,same:string>>"
REDRAWN = "array<struct<kind:string,same:string,new:string>>"


def _part(kind: str | Column, value: Column) -> Column:
    """A part as written, and what is the ``same`` in all its spellings."""
    if isinstance(kind, Column):
        return F.struct(kind.alias("kind"), value.alias("value"), F.lower(value).alias("same"))
    number = F.regexp_replace(value, PHONE_PREFIX, "") if kind == "phone" else value
    same = F.regexp_replace(number, r"\D", "") if kind in ("phone", "card") else F.lower(value)
    return F.struct(F.lit(kind).alias("kind"), value.alias("value"), same.alias("same"))


def with_mentions(names: Column) -> Column:
    """The pattern of all entities and of the given names, in capitals too, where they have no title."""
    spellings = F.transform(names, lambda n: F.concat_ws("|", n["value"], F.upper(n["value"]), F.initcap(n["value"])))
    name = F.concat(F.lit("(?:"), F.array_join(spellings, "|"), F.lit(r")(?!\p{L}|(?!'s(?!\p{L}))['-]\p{L})"))
    return F.concat(F.lit(rf"{ENTITY}|(?<![\p{{L}}\p{{N}}]|\p{{L}}['-])"), name, F.lit("(?: "), name, F.lit(")?"))


def _mention(words: Column, names: Column) -> Column:
    """The parts of a mention without title; a name that is both is a first name only before another."""
    kinds = lambda word: F.transform(F.filter(names, lambda n: n["same"] == F.lower(word)), lambda n: n["kind"])
    first, last = F.get(words, F.lit(0)), F.get(words, F.lit(1))
    return F.when(F.size(words) == 2, F.array(_part(F.array_max(kinds(first)), first), _part(F.array_min(kinds(last)), last))).otherwise(
        F.array(_part(F.array_min(kinds(first)), first))
    )


def parts_of(entity: Column, names: Column | None = None) -> Column:
    """The parts of an entity that get surrogates; none for a number that only looks like one.

    ``names`` are those that the text also mentions without a title.
    """
    words = F.split(entity, " ")
    first, second = F.get(words, F.lit(0)), F.get(words, F.lit(1))
    gender = F.when(F.rtrim(first, F.lit(".")).isin(FEMALE), "female").otherwise("male")
    name = F.when(F.size(words) == 3, F.array(_part(gender, second), _part("family", F.get(words, F.lit(2))))).otherwise(
        F.array(_part("family", second))
    )
    known = F.array(_part(F.when(F.substring_index(first, "-", 1).isin(WOMEN), "female").otherwise("male"), first), _part("family", second))
    digits = F.regexp_replace(entity, r"\D", "")
    numbers = F.transform(F.split(entity, r"\."), lambda n: n.try_cast("int"))
    none = F.array().cast(PARTS)
    return (
        F.when(entity.contains("@"), F.array(_part("email", entity)))
        .when(entity.rlike(f"^{TITLE}"), name)
        .when(entity.rlike(r"^\p{L}[\p{L}' -]*$"), known if names is None else _mention(words, names))
        .when(entity.rlike("^[0-9a-fA-F]{32,}$"), F.array(_part("secret", entity)))
        .when(entity.rlike(rf"^{IP}$"), F.when(F.forall(numbers, lambda n: n <= 255), F.array(_part("ip", entity))).otherwise(none))
        .when(entity.rlike(rf"^{CARD}$"), F.when(F.call_function("luhn_check", digits), F.array(_part("card", entity))).otherwise(none))
        .otherwise(F.array(_part("phone", entity)))
    )


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _draw(seed: Column, place: Column | int, most: int) -> Column:
    """A number from 0 to most - 1 for a place of a keyed hash."""
    return F.pmod(F.xxhash64(seed, place if isinstance(place, Column) else F.lit(place)), F.lit(most)).cast("int")


def _redrawn(value: Column, seed: Column) -> Column:
    """Small letters and digits drawn anew; all else stays."""

    def character(c: Column, i: Column) -> Column:
        of = lambda alphabet: F.substring(F.lit(alphabet), _draw(seed, i, len(alphabet)) + 1, F.lit(1))
        return F.when(c.rlike("[0-9]"), of("0123456789")).when(c.rlike(r"\p{Ll}"), of("abcdefghijklmnopqrstuvwxyz")).otherwise(c)

    return F.array_join(F.transform(F.split(value, ""), character), "")


def _card(digits: Column, seed: Column) -> Column:
    """The first digit stays, and the last makes the number pass the Luhn check."""
    doubled = lambda n, i: F.when(i % 2 == 0, F.when(n > 4, 2 * n - 9).otherwise(2 * n)).otherwise(n)

    def checked(body: Column) -> Column:
        numbers = F.transform(F.reverse(F.split(body, "")), lambda c: c.try_cast("int"))
        total = F.aggregate(F.transform(numbers, doubled), F.lit(0), lambda a, b: a + b)
        return F.concat(body, F.pmod(-total, F.lit(10)).cast("string"))

    return _once(F.concat(F.left(digits, F.lit(1)), _redrawn(F.substring(digits, F.lit(2), F.length(digits) - 2), seed)), checked)


def _name(kind: Column, value: Column, seed: Column, attempt: Column) -> Column:
    """A name of the same gender and script, in small letters; every further attempt adds a syllable."""

    def of(script: str) -> Column:
        pick = lambda words, place: F.get(F.array(*[F.lit(w.lower()) for w in words]), _draw(seed, place, len(words)))
        more = lambda start: F.array_join(F.transform(F.sequence(F.lit(1), start + attempt), lambda i: pick(SYLLABLES[script], i)), "")
        first = F.when(kind == "male", pick(FIRST_NAMES[script, "male"], 0)).otherwise(pick(FIRST_NAMES[script, "female"], 0))
        return F.when(kind == "family", more(F.lit(4))).otherwise(F.when(attempt == 0, first).otherwise(F.concat(first, F.lit("-"), more(F.lit(1)))))

    return F.when(value.rlike(r"\p{IsCyrillic}"), of("cyrillic")).otherwise(of("latin"))


def surrogate(kind: Column, same: Column, key: str, attempt: Column) -> Column:
    """The replacement that key, part and attempt give, in small letters and without separators."""

    def drawn(seed: Column) -> Column:
        local_end = F.length(same) - F.length(F.substring_index(same, ".", -1))
        octets = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (_draw(seed, i, 254) + 1).cast("string")), ".")
        hexadecimal = F.transform(F.split(same, ""), lambda c, i: F.substring(F.lit("0123456789abcdef"), _draw(seed, i, 16) + 1, F.lit(1)))
        return (
            F.when(kind == "email", F.concat(_redrawn(F.left(same, local_end), seed), F.substring_index(same, ".", -1)))
            .when(kind == "phone", F.concat(F.left(same, F.lit(1)), _redrawn(F.substring(same, F.lit(2), F.length(same)), seed)))
            .when(kind == "card", _card(same, seed))
            .when(kind == "ip", octets)
            .when(kind == "secret", F.array_join(hexadecimal, ""))
            .otherwise(_name(kind, same, seed, attempt))
        )

    return _once(F.sha2(F.concat_ws("\0", F.lit(key), kind, same, attempt.cast("string")), 256), drawn)


def written_like(kind: Column, new: Column, value: Column) -> Column:
    """A surrogate in the format of the mention it replaces: its separators, country code and letter case."""
    start = F.when(kind == "phone", F.length(F.regexp_extract(value, PHONE_PREFIX, 0))).otherwise(0)

    def digits_in(body: Column) -> Column:
        before = lambda i: F.length(F.regexp_replace(F.substring(body, F.lit(1), i + 1), r"\D", ""))
        return F.array_join(
            F.transform(F.split(body, ""), lambda c, i: F.when(c.rlike("[0-9]"), F.substring(new, before(i), F.lit(1))).otherwise(c)), ""
        )

    number = F.concat(F.left(value, start), _once(F.substring(value, start + 1, F.length(value)), digits_in))
    capitals = F.zip_with(F.split(new, ""), F.split(value, ""), lambda n, v: F.when(v != F.lower(v), F.upper(n)).otherwise(n))
    return (
        F.when(kind.isin("phone", "card"), number)
        .when(value == F.lower(value), new)
        .when(value == F.upper(value), F.upper(new))
        .when(kind.isin("email", "secret"), F.array_join(capitals, ""))
        .otherwise(F.array_join(F.transform(F.split(new, "-"), F.initcap), "-"))
    )


def _settled(parts: DataFrame, key: str) -> DataFrame:
    """The parts (kind, same) whose first surrogate clashes, each with one that doesn't.

    Of parts with one surrogate the smallest value keeps it. All real values count as taken.
    """
    drawn = parts.withColumn("attempt", F.lit(0))
    while True:
        new = surrogate(F.col("kind"), F.col("same"), key, F.col("attempt"))
        drawn = materialize(drawn.select("kind", "same", "attempt", new.alias("new")), "surrogates")
        taken = drawn.select("kind", F.col("same").alias("new"), F.lit("").alias("holder"))
        held = drawn.select("kind", "new", F.col("same").alias("holder")).unionAll(taken)
        holders = held.groupBy("kind", "new").agg(F.min("holder").alias("holder"), F.count("*").alias("n")).filter("n > 1")
        clashes = drawn.join(holders, ["kind", "new"]).filter("holder != same").select("kind", "same", F.lit(1).alias("more"))
        if clashes.isEmpty():
            return drawn.filter("attempt > 0").select("kind", "same", "new")
        drawn = drawn.join(clashes, ["kind", "same"], "left").select("kind", "same", (F.col("attempt") + F.coalesce("more", F.lit(0))).alias("attempt"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """The documents with surrogates in ``text``, as ``row``, and n_replaced, the entities replaced.

    The same key gives the same surrogates, so keep it secret. Texts without entities stay as they
    are, null included; numbers that fail the card or IP checks stay too. Repeated rows are treated
    alike. Further columns are kept whatever their names.
    """
    text = F.col("row.text")
    found = docs.select(F.struct("*").alias("row")).select(
        "row", F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))).alias("entities")
    )
    some = F.size(F.coalesce("entities", F.array())) > 0
    own = found.filter(some).select("row.text", F.explode(F.flatten(F.transform("entities", lambda e: parts_of(e)))).alias("part"))
    redrawn = _settled(own.select("part.kind", "part.same").distinct(), key)
    if redrawn.isEmpty():
        found = found.withColumn("redrawn", F.array().cast(REDRAWN))
    else:
        own = own.select(F.xxhash64("text").alias("hash"), "part.kind", "part.same").distinct().join(redrawn, ["kind", "same"])
        # Stored before the join, so that Spark can split a text with very many copies.
        own = materialize(own.groupBy("hash").agg(F.collect_list(F.struct("kind", "same", "new")).alias("redrawn")), "redrawn")
        found = found.withColumn("hash", F.when(some, F.xxhash64(text)).otherwise(F.xxhash64("row")))
        found = found.join(own, "hash", "left").withColumn("redrawn", F.coalesce("redrawn", F.array().cast(REDRAWN)))

    names = F.filter(F.flatten(F.transform("entities", lambda e: parts_of(e))), lambda p: p["kind"].isin("male", "female", "family"))
    found = found.withColumn("names", F.when(some, F.array_distinct(names)))
    named = F.coalesce(F.size("names"), F.lit(0)) > 0
    pattern = with_mentions(F.col("names"))
    found = found.withColumn("between", F.when(named, F.split(text, pattern)).when(some, F.split(text, ENTITY))).withColumn(
        "entities", F.when(named, F.regexp_extract_all(text, pattern, F.lit(0))).otherwise(F.col("entities"))
    )

    def replaced(part: Column) -> Column:
        other = F.filter("redrawn", lambda r: (r["kind"] == part["kind"]) & (r["same"] == part["same"]))
        new = F.coalesce(F.get(other, F.lit(0))["new"], surrogate(part["kind"], part["same"], key, F.lit(0)))
        return _once(new, lambda n: written_like(part["kind"], n, part["value"]))

    def rewritten(entity: Column) -> Column:
        title = F.when(entity.rlike(f"^{TITLE}"), F.concat(F.substring_index(entity, " ", 1), F.lit(" "))).otherwise("")
        return _once(
            parts_of(entity, F.col("names")),
            lambda parts: F.when(F.size(parts) == 0, entity).otherwise(F.concat(title, F.array_join(F.transform(parts, replaced), " "))),
        )

    pieces = F.zip_with("between", F.transform("entities", rewritten), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    return found.select(
        F.col("row").withField("text", F.when(some, F.array_join(pieces, "")).otherwise(text)).alias("row"),
        F.when(some, F.size(F.filter(F.transform("entities", lambda e: parts_of(e, F.col("names"))), lambda p: F.size(p) > 0))).otherwise(0).alias("n_replaced"),
    )
