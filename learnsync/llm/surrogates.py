"""Replace personal data by keyed surrogates of the same kind and format.

Detected entities are e-mail addresses, phone, card, bank-account and social-security numbers,
IPv4 addresses, credentials and names that follow a form of address.  Where a document introduces a
name that way, the name is replaced wherever else the document has it, with or without a title.
Given and family names have surrogates of their own, so "Mr. John Smith", "Mr. Smith" and "Smith"
go on to share a family name.  A surrogate is derived from
a secret key and the entity alone, so one entity reads the same in every document (also when a
number is spaced differently), while nobody without the key can link the two.  Names keep gender
and script, numbers keep their separators, card numbers keep the validity of their check digit.
The digits of a number go through a keyed permutation of all numbers of that length, so different
numbers have different surrogates however many of them there are.  Other surrogates are compared over
the whole corpus, and colliding ones are drawn again from a larger choice.  A surrogate may by chance be
the value of someone else.

All work is done by built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnsync.llm.frames import let
from learnsync.session import materialize

# Forms of address and the gender they tell.
MALE_TITLES = "Mr|Herr|Herrn|Monsieur|Señor|Sr|Signor|Господин|Г-н"
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Signora|Госпожа|Г-жа"

# Ends of numbers and entities that start with a digit.
END = r"(?![\p{L}\p{N}])"
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
IP = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\p{L}\p{N}]|\.\d)"
SSN = r"\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}-])"
# A card number in one run or in the groups printed on cards; some issuers add a fifth group.
CARD = (
    rf"(?:\d{{13,19}}|(?:5[0678]|6[237])\d\d(?: \d{{4}}){{3}} \d{{1,3}}(?![.-]\d)|\d{{4}}(?:(?: \d{{4}}){{3}}|(?:-\d{{4}}){{3}})"
    rf"|3\d{{3}}(?: \d{{6}} \d{{4,5}}|-\d{{6}}-\d{{4,5}})){END}"
)
# A space within a number, but not one before another entity.  In a long row of groups of four, the
# last ones are the card.
GAP = rf" (?!{IP}|{SSN}|{CARD}(?:(?: \d{{4}}){{4}})*+(?! \d{{4}}{END})|{EMAIL})"
# After a subscriber number like 123-4567, 45-67 or eight digits in a run, a space ends a phone number.
PHONE_GAP = rf"(?<!\d{{3}}-\d{{4}}|-\d\d-\d\d|\d{{8}}){GAP}"
ABROAD = rf"\+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)[ .-]?)?\d{{2,4}}(?:(?:[.-]|{PHONE_GAP})?\d{{2,4}}){{1,4}}"

# A name without a possessive ending.
NAME = r"\p{Lu}(?=[\p{L}'’-])\p{L}*+(?:['’-](?!s(?!\p{L}))\p{L}++)*+"
TITLED = rf"(?:{MALE_TITLES}|{FEMALE_TITLES})\.? {NAME}(?: {NAME}){{0,2}}"

KINDS = {
    "email": EMAIL,
    "secret": r"(?i:token|secret|password|passwd|api[_-]?key|access[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?[A-Za-z0-9+/_=-]{8,}+|(?:AKIA|ghp_|sk-)[A-Za-z0-9]{16,}+|[0-9a-f]{32,}+(?![\p{L}\p{N}])",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "ip": IP,
    "card": rf"{CARD}|(?!{SSN}|\d{{3}}[ -]\d{{3}}-\d{{4}}{END})\d(?:(?:-|{GAP})?\d){{12,18}}{END}",
    "ssn": SSN,
    # Ten digits after +1; elsewhere preferably an end that no further group is tied to.
    "phone": (
        rf"\+1[ .-]?(?:\(\d{{3}}\)|\d{{3}})[ .-]?\d{{3}}[ .-]?\d{{4}}{END}|{ABROAD}(?![\p{{L}}\p{{N}}]|[.-]\d)|{ABROAD}{END}"
        rf"|(?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}}{END}"
    ),
    "person": TITLED,
}
# What stays of an entity: the name and quote before a credential, a phone number's country code.
KEPT = r"\A(?:(?i:token|secret|pass[a-z]+|[a-z]+[_-]?key)\s*[=:]\s*[\"']?|AKIA|ghp_|sk-|\+\d{1,3}(?=[ .(-]))?"
ANY = r"(?<![\p{L}\p{N}_])(?:" + "|".join(KINDS.values()) + ")"

# Given names by script and gender, and syllables from which family names are put together.
NAMES = {
    ("latin", "male"): "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karim Leon Marco Nils Oscar Pavel".split(),
    ("latin", "female"): "Anna Bella Clara Diana Elena Flora Greta Helen Irene Julia Karin Laura Marta Nora Olga Paula".split(),
    ("cyrillic", "male"): "Андрей Борис Виктор Глеб Денис Егор Иван Кирилл".split(),
    ("cyrillic", "female"): "Анна Вера Галина Дарья Елена Зоя Ирина Ксения".split(),
}
SYLLABLES = {
    "latin": "ba be bo da de do ka ke ko la le lo ma me mo na ne no ra re ro sa se so ta te to va ve vo za zo".split(),
    "cyrillic": "ба бе бо да де до ка ке ко ла ле ло ма ме мо на не но ра ре ро са се со та те то ва ве во за зо".split(),
}
LETTERS = {"latin": "abcdefghijklmnopqrstuvwxyz", "cyrillic": "абвгдежзиклмнопрстуфхцчшэюя", "greek": "αβγδεζηθικλμνξοπρστυφχψω"}


def _draw(digest: Column, at: Column | int, most: int) -> Column:
    """The ``at``-th number below ``most`` (up to 65,536) that a hexadecimal digest gives."""
    start = F.pmod(F.lit(at) * 3, F.lit(124)) + 1
    return F.pmod(F.conv(F.substring(digest, start, F.lit(4)), 16, 10).cast("long"), F.lit(most))


def _pick(values: list[str], digest: Column, at: int) -> Column:
    return F.array(*map(F.lit, values))[_draw(digest, at, len(values)).cast("int")]


def kind_of(entity: Column) -> Column:
    """The first kind whose pattern covers the whole entity."""
    kind = F.lit("person")
    for name, pattern in reversed(list(KINDS.items())[:-1]):
        kind = F.when(entity.rlike(rf"\A(?:{pattern})\z"), name).otherwise(kind)
    return kind


def _is_person(entity: Column) -> Column:
    return entity.rlike(rf"\A{TITLED}\z")


def parts_of(entity: Column) -> Column:
    """``kind`` and ``entity`` of all that has a surrogate of its own.

    That is the entity as a whole or, for a person, each name after the title: given names of a
    gender, then the family name.
    """
    words = F.split(entity, " ")
    given = F.when(F.regexp_replace(words[0], r"\.", "").isin(FEMALE_TITLES.split("|")), "female").otherwise("male")
    names = F.transform(
        F.slice(words, 2, F.size(words)),
        lambda name, at: F.struct(F.when(at == F.size(words) - 2, "family").otherwise(given).alias("kind"), name.alias("entity")),
    )
    return F.when(_is_person(entity), names).otherwise(F.array(F.struct(kind_of(entity).alias("kind"), entity.alias("entity"))))


def canonical(entity: Column, kind: Column) -> Column:
    """What makes two mentions the same entity: case and separators don't."""
    bare = F.regexp_replace(entity, r"[^\p{L}\p{N}]", "")
    return (
        F.when(kind == "email", F.lower(entity))
        .when(kind.isin("male", "female", "family"), F.lower(entity))
        .when(kind.isin("secret", "ip"), entity)
        .otherwise(bare)
    )


def _luhn(digits: Column) -> Column:
    doubled = F.transform(F.reverse(digits), lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10


def _permuted(left: Column, right: Column, left_size: Column, right_size: Column, seed: Column) -> Column:
    """A keyed permutation of all pairs of numbers below the given sizes (a Feistel network)."""

    def turn(pair: Column, number: Column) -> Column:
        drawn = F.conv(F.substring(F.sha2(F.concat_ws("|", seed, number.cast("string"), pair["right"].cast("string")), 256), 1, 12), 16, 10)
        mixed = F.pmod(pair["left"] + drawn.cast("long"), pair["left_size"])
        return F.struct(pair["right"].alias("left"), mixed.alias("right"), pair["right_size"].alias("left_size"), pair["left_size"].alias("right_size"))

    start = F.struct(left.alias("left"), right.alias("right"), left_size.alias("left_size"), right_size.alias("right_size"))
    return F.aggregate(F.array(*map(F.lit, range(4))), start, turn)


def _digits(digits: Column, seed: Column) -> Column:
    """As many other digits; different ones for different digits under one seed."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    ten_to = lambda power: F.rpad(F.lit("1"), power + 1, F.lit("0")).cast("long")
    left, right = F.substring(digits, F.lit(1), half).cast("long"), F.substring(digits, half + 1, rest).cast("long")
    padded = lambda number, size: F.lpad(number.cast("string"), size, F.lit("0"))
    seed = F.concat_ws("|", seed, F.length(digits).cast("string"))
    return let(
        _permuted(left, right, ten_to(half), ten_to(rest), seed),
        lambda pair: F.concat(padded(pair["left"], half), padded(pair["right"], rest)),
    )


def _ip(entity: Column, seed: Column) -> Column:
    parts = F.transform(F.split(entity, r"\."), lambda part: part.cast("long"))
    size = F.lit(65536).cast("long")
    pair = _permuted(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], size, size, seed)
    bytes_of = lambda number: [F.shiftright(number, 8).cast("string"), F.pmod(number, F.lit(256)).cast("string")]
    return let(pair, lambda p: F.concat_ws(".", *bytes_of(p["left"]), *bytes_of(p["right"])))


def _check_digit(body: Column) -> Column:
    numbers = F.transform(F.split(F.concat(body, F.lit("0")), ""), lambda c: c.cast("int"))
    return F.pmod(-_luhn(numbers), F.lit(10))


def _card(entity: Column, seed: Column) -> Column:
    """Digits with the same first digit, whose check digit is as right or as far off as the original's."""

    def changed(digits: Column) -> Column:
        count = F.length(digits)
        body, last = F.substring(digits, F.lit(1), count - 1), F.substring(digits, -1, 1).cast("int")
        drawn = F.concat(F.substring(digits, 1, 1), _digits(F.substring(digits, F.lit(2), count - 2), seed))
        return let(drawn, lambda new: F.concat(new, F.pmod(_check_digit(new) + last - _check_digit(body), F.lit(10)).cast("string")))

    return let(F.regexp_replace(entity, r"\D", ""), changed)


def _letter(char: Column, digest: Column, at: Column) -> Column:
    """A letter of the same script and case, or a digit for a digit."""
    options = F.lit(LETTERS["latin"])
    for script in ("cyrillic", "greek"):
        options = F.when(char.rlike(rf"\p{{Is{script.title()}}}"), LETTERS[script]).otherwise(options)
    drawn = F.substring(options, F.pmod(_draw(digest, at, 65536), F.length(options)).cast("int") + 1, F.lit(1))
    return (
        F.when(char.rlike(r"\p{N}"), _draw(digest, at, 10).cast("string"))
        .when(char.rlike(r"\p{Lu}"), F.upper(drawn))
        .otherwise(drawn)
    )


def _scrambled(text: Column, digest: Column) -> Column:
    """Every letter and digit replaced in its place; the same digits spaced otherwise give the same."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    return F.aggregate(
        F.split(text, ""),
        start,
        lambda done, char: F.when(
            char.rlike(r"[\p{L}\p{N}]"),
            F.struct(F.concat(done["out"], _letter(char, digest, done["at"])).alias("out"), (done["at"] + 1).alias("at")),
        ).otherwise(F.struct(F.concat(done["out"], char).alias("out"), done["at"].alias("at"))),
        lambda done: done["out"],
    )


def _refill(layout: Column, digits: Column) -> Column:
    """Put ``digits`` in the places of the digits of ``layout``."""
    return F.aggregate(
        F.split(layout, ""),
        F.struct(F.lit("").alias("out"), F.lit(1).alias("at")),
        lambda done, char: F.when(
            char.rlike(r"\d"),
            F.struct(F.concat(done["out"], F.substring(digits, done["at"], F.lit(1))).alias("out"), (done["at"] + 1).alias("at")),
        ).otherwise(F.struct(F.concat(done["out"], char).alias("out"), done["at"].alias("at"))),
        lambda done: done["out"],
    )


def _name(entity: Column, kind: Column, digest: Column, attempt: Column) -> Column:
    """A name of the same script; given names keep the gender, and further attempts make names longer."""

    def syllables(script: str, count: int) -> Column:
        return F.initcap(F.concat(*(_pick(SYLLABLES[script], digest, at) for at in range(2, 2 + count))))

    def named(script: str) -> Column:
        given = F.when(kind == "female", _pick(NAMES[script, "female"], digest, 0)).otherwise(_pick(NAMES[script, "male"], digest, 0))
        given = F.when(attempt > 0, F.concat(given, F.lit("-"), syllables(script, 6))).otherwise(given)
        family = F.when(attempt > 0, syllables(script, 9)).otherwise(syllables(script, 5))
        return F.when(kind == "family", family).otherwise(given)

    return F.when(entity.rlike(r"\p{IsCyrillic}"), named("cyrillic")).otherwise(named("latin"))


def surrogate(entity: Column, kind: Column, key: str, attempt: Column) -> Column:
    """The replacement of one detected entity; ``attempt`` above 0 draws another one."""

    def drawn(digest: Column) -> Column:
        kept = F.regexp_extract(entity, KEPT, 0)
        value = F.substring(entity, F.length(kept) + 1, F.length(entity))
        hexadecimal = F.translate(_scrambled(value, digest), "ghijklmnopqrstuvwxyz", "abcdefabcdefabcdefab")
        return (
            F.when(
                kind == "email",
                F.concat(
                    _scrambled(F.lower(F.substring_index(entity, "@", 1)), digest),
                    F.lit("@mail"),
                    (_draw(digest, 38, 1000) * 1000 + _draw(digest, 39, 1000)).cast("string"),
                    F.lit(".example.com"),
                ),
            )
            .when(kind == "secret", F.concat(kept, F.when(value.rlike(r"\A[0-9a-f]+\z"), hexadecimal).otherwise(_scrambled(value, digest))))
            .when(kind == "card", _refill(entity, _card(entity, series)))
            .when(kind == "ip", _ip(entity, series))
            .when(kind.isin("ssn", "phone"), F.concat(kept, _refill(value, _digits(F.regexp_replace(value, r"\D", ""), series))))
            .when(kind.isin("male", "female", "family"), _name(entity, kind, digest, attempt))
            .otherwise(F.concat(kept, _scrambled(value, digest)))
        )

    if not key:
        raise ValueError("surrogates need a secret key")
    series = F.concat_ws("|", F.lit(key), kind, attempt.cast("string"))
    seed = F.concat_ws("|", series, canonical(entity, kind))
    return let(F.sha2(seed, 512), drawn)


def _redrawn(entities: DataFrame, key: str) -> DataFrame | None:
    """Those of ``entities`` (as ``parts_of`` gives them) whose first surrogate was taken already.

    Returns ``kind``, ``canonical`` and ``attempt``.
    A surrogate is taken if a smaller entity of the kind has it.  None if every first surrogate stands.
    """
    pool = (
        entities.withColumn("canonical", canonical(F.col("entity"), F.col("kind")))
        .groupBy("kind", "canonical")
        .agg(F.min("entity").alias("entity"))
        .withColumn("attempt", F.lit(0))
    )
    pool, redrawn = materialize(pool, "entities"), None
    while True:
        drawn = pool.withColumn(
            "fake", canonical(surrogate(F.col("entity"), F.col("kind"), key, F.col("attempt")), F.col("kind"))
        )
        drawn = materialize(drawn, "entity-surrogates")
        holders = drawn.select("kind", "fake", F.concat(F.lit("+"), "canonical").alias("holder"))
        taken = holders.groupBy("kind", "fake").agg(F.min("holder").alias("holder"), F.count("*").alias("n")).where("n > 1")
        clash = F.col("holder").isNotNull() & (F.col("holder") != F.concat(F.lit("+"), "canonical"))
        marked = drawn.join(taken.drop("n"), ["kind", "fake"], "left").withColumn("clash", clash)
        if marked.where("clash").isEmpty():
            return redrawn
        pool = materialize(
            marked.select("kind", "canonical", "entity", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt")),
            "entities",
        )
        redrawn = pool.where("attempt > 0").select("kind", "canonical", "attempt")


def replace_entities(docs: DataFrame, key: str, text: str = "text", output: str = "text") -> DataFrame:
    """Write into ``output`` the text with every detected entity replaced; add ``n_entities``.

    Other columns and texts without entities stay as they are; NULL stays NULL with
    ``n_entities`` 0.  Names without a title count where the document has them with one.  Equal entities have equal surrogates in all rows, different entities of a
    kind different ones.
    """
    body = F.col(text)
    found = F.regexp_extract_all(body, F.lit(ANY), F.lit(0))
    entities = docs.where(body.rlike(ANY)).select(F.explode(found).alias("entity")).distinct()
    entities = entities.select(F.inline(parts_of(F.col("entity"))))
    redrawn = _redrawn(entities, key)
    digest = F.sha2(body, 256)
    if redrawn is None:
        attempts = None
    else:
        mentions = (
            docs.where(body.rlike(ANY))
            .select(digest.alias("_digest"), F.explode(found).alias("entity"))
            .select("_digest", F.inline(parts_of(F.col("entity"))))
            .withColumn("canonical", canonical(F.col("entity"), F.col("kind")))
            .select("_digest", "kind", "canonical")
            .distinct()
            .join(redrawn, ["kind", "canonical"])
        )
        of_text = mentions.groupBy("_digest").agg(
            F.map_from_entries(F.collect_list(F.struct(F.concat_ws("|", "kind", "canonical"), "attempt"))).alias("_attempts")
        )
        docs = docs.withColumn("_digest", digest).join(of_text, "_digest", "left").drop("_digest")
        attempts = F.col("_attempts")

    def replaced_part(part: Column) -> Column:
        entity, kind = part["entity"], part["kind"]
        if attempts is None:
            return surrogate(entity, kind, key, F.lit(0))
        attempt = F.try_element_at(attempts, F.concat_ws("|", kind, canonical(entity, kind)))
        return surrogate(entity, kind, key, F.coalesce(attempt, F.lit(0)))

    def replaced(entity: Column) -> Column:
        title = F.when(_is_person(entity), F.regexp_extract(entity, r"\A\S+ ", 0)).otherwise("")
        return F.concat(title, F.array_join(F.transform(parts_of(entity), replaced_part), " "))

    def filled(clean: Column, fakes: Column) -> Column:
        return F.array_join(F.zip_with(clean, fakes, lambda text, fake: F.concat(text, F.coalesce(fake, F.lit("")))), "")

    between = F.split(body, ANY, -1)
    names = F.flatten(F.transform(F.filter(found, _is_person), parts_of))
    bare = F.concat(
        F.lit(r"(?<![\p{L}\p{N}_]|\p{L}['’-])(?:"), F.array_join(names["entity"], "|"), F.lit(r")(?![\p{L}\p{N}_]|-\p{L})")
    )

    def renamed(known: Column) -> Column:
        """The text between entities, without the names that titled mentions tell."""

        def of_segment(segment: Column) -> Column:
            again = F.regexp_extract_all(segment, known["bare"], F.lit(0))
            fakes = F.transform(again, lambda name: F.get(known["fakes"], F.array_position(known["names"], name).cast("int") - 1))
            return filled(F.split(segment, known["bare"], -1), fakes)

        return F.transform(between, of_segment)

    known = F.struct(bare.alias("bare"), names["entity"].alias("names"), F.transform(names, replaced_part).alias("fakes"))
    has, has_names = body.rlike(ANY), body.rlike(rf"(?<![\p{{L}}\p{{N}}_]){TITLED}") & (F.size(names) > 0)
    clean = F.when(has_names, let(known, renamed)).otherwise(between)
    again = F.size(F.split(F.array_join(between, "\n"), bare, -1)) - 1
    return docs.select(
        *[c for c in docs.columns if c not in (output, "_attempts", "n_entities")],
        F.when(has, filled(clean, F.transform(found, replaced))).otherwise(body).alias(output),
        F.when(has, F.size(between) - 1 + F.when(has_names, again).otherwise(0)).otherwise(0).alias("n_entities"),
    )
