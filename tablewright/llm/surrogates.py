"""Personal data replaced by keyed surrogates of the same type and format.

Detected entities are e-mail addresses, IPv4 and IPv6 addresses, telephone numbers
(national ones as written in English, French, German and Spanish), card and
social-security numbers, IBANs, access tokens, and people named after a form of address.
A surrogate is a keyed hash of what the entity *is* (its canonical form: digits of
a number, lower case of an address), written the way it was *mentioned* (spaces,
brackets, capitals, script).  One entity thus has one surrogate everywhere, and
nothing needs to be remembered between documents.

Numbers and IPv4 addresses are few per format, and a corpus may hold most of them.
They are therefore shuffled within their format by a keyed permutation: distinct
ones stay distinct and none stays itself, without a search.  Such a surrogate may be
another real number of the corpus, which is itself replaced wherever it stands.

For the other types a hash cannot promise distinctness.  So their distinct entities
are checked against each other once: where two would get one surrogate, or a surrogate
is a real entity of the corpus, the later one by canonical form gets another try,
until none clashes.  Only these few exceptions are joined back to the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.text import broadcast_if_small, read_table
from tablewright.session import materialize

_TITLES = {"m": ["Mr", "Herr", "Señor", "Monsieur", "Господин", "Κύριος"], "f": ["Mrs", "Ms", "Miss", "Frau", "Señora", "Madame", "Госпожа", "Κυρία"]}
_TITLE = r"(?:" + "|".join(_TITLES["m"] + _TITLES["f"]) + r")\.? "

# The last part of a number: one long group, perhaps with an extension, or several short ones.
_LOCAL = r"(?:\d{5,8}(?:-\d{1,5})?|\d{2,4}(?:[ -]\d{2,5}){1,3})"
_PHONE_END = r"(?![\d\p{L}]|[.,/-]\d)"
# Forms of known length come first, so that a number that follows is not taken for a part.
_INTERNATIONAL = [
    r"(?:1[ .-]?\d{3}|\d{1,3}[ .-]?\(\d{3}\))[ .-]?\d{3}[ .-]?\d{4}(?!\d)",
    r"33[ .-]?(?:\(0\) ?)?\d(?:[ .-]?\d{2}){4}(?!\d)",
    r"34(?:[ .-]?\d){9}(?!\d)",
    r"\d{1,3}[ .-]?(?:\(\d{1,5}\) ?(?:\d{1,5}[ ./-]{1,3})?|\d{1,5}[ ./-]{1,3})" + _LOCAL + _PHONE_END,
    r"\d{1,3}[ .-]?\d{6,12}(?!\d)",
    r"\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,3}(?!\d)",
]
_NATIONAL = [
    r"(?:1[ .-])?(?:\([2-9]\d{2}\) ?|[2-9]\d{2}[ .-])\d{3}[ .-]\d{4}",  # North America
    r"0[1-9](?:\d{8}|(?: \d{2}){4}|(?:\.\d{2}){4}|(?:-\d{2}){4})",  # France
    r"[6-9]\d{2}(?:(?:[ -]\d{3}){2}|(?:[ -]\d{2}){3})|[89]\d[ -]\d{3}(?:[ -]\d{2}){2}",  # Spain
    r"(?:\(0[1-9]\d{1,4}\)[ /-]{0,3}|0[1-9]\d{1,4}(?: ?[/-] ?| ))" + _LOCAL,  # Germany, United Kingdom
    r"0[1-9]\d{8,10}",
]
_PHONE = (
    r"(?:\+(?:" + "|".join(_INTERNATIONAL) + r")"
    r"|(?=[(\d])(?<![\p{L}\d_+])(?<!\d[.,/-])(?:" + "|".join(_NATIONAL) + ")" + _PHONE_END + ")"
)

#: Each type's pattern, in the order in which they are tried.
PATTERNS = {
    "email": r"(?<![\p{L}\w.%+-])[\p{L}\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "token": r"(?<![0-9A-Za-z])(?=[A-Za-z_-]*\d)(?:[0-9a-f]{32,}|[0-9A-F]{32,}|(?:sk-|ghp_|AKIA)[0-9A-Za-z]{16,})(?![0-9A-Za-z])",
    "iban": r"(?<![\p{L}\d])(?=[A-Z]{2}(?:[A-Z ]{0,6}\d){10})[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2,6}(?: ?[0-9A-Z]{1,3})?(?![\p{L}\d])",
    # Global, site and link addresses, which start with a full group; `a::b` in a program is none.
    "ipv6": r"(?<![\p{L}\d:.])(?=[A-Fa-f:]*\d)(?i:[23][0-9a-f]{3}|f[cd][0-9a-f]{2}|fe[89ab][0-9a-f])"
    r"(?:(?::[0-9A-Fa-f]{1,4}){7}|(?::[0-9A-Fa-f]{1,4}){0,5}::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})?)(?![\p{L}\d]|:[\p{L}\d:])",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<!\d)(?:\d{4}(?:[ -]\d{4}){3}|\d{13,19})(?!\d)",
    "phone": _PHONE,
    "person": r"(?=\p{Lu})\b" + _TITLE + r"\p{Lu}[\p{L}'-]+(?: \p{Lu}[\p{L}'-]+)?",
}
# No entity starts between two letters, which is where most characters of a text are.
_ANY = r"(?:(?<!\p{L})|(?!\p{L}))(?:" + "|".join(PATTERNS.values()) + ")"
# Every entity has a digit, an @ or a form of address; texts without any are done with one quick look.
_HINT = r"[@\d]|" + _TITLE

#: Types whose surrogates come from a permutation.
PERMUTED = ("phone", "card", "ssn", "ip")

_LATIN, _CYRILLIC, _GREEK = "bdfgklmnprstvzaeiou", "бдфгклмнпрствзаеиоу", "βδφγκλμνπρστωζαειου"


def _kind(mention: Column) -> Column:
    """Type of a mention, told from its looks."""
    return (
        F.when(mention.contains("@"), "email")
        .when(mention.startswith("+"), "phone")
        .when(mention.rlike(r"^\p{Lu}\p{L}+\.? \p{Lu}"), "person")
        .when(mention.rlike(r"^\d{1,3}(?:\.\d{1,3}){3}$"), "ip")
        .when(mention.rlike(r"^[0-9A-Fa-f]{4}:"), "ipv6")
        .when(mention.rlike(r"^[A-Z]{2}\d{2}(?: ?[0-9A-Z]){8,27}$"), "iban")
        .when(mention.rlike(r"^\d{3}-\d{2}-\d{4}$"), "ssn")
        .when(mention.rlike(r"^(?:\d[ -]?){13,19}$"), "card")
        .when(mention.rlike(r"^[\d ()./-]{7,25}$"), "phone")
        .otherwise("token")
    )


def _gender(mention: Column) -> Column:
    return F.when(mention.rlike("^(?:" + "|".join(_TITLES["f"]) + r")\b"), "f").otherwise("m")


def _canonical(kind: Column, mention: Column) -> Column:
    """What a mention refers to, however it is written."""
    return (
        F.when(kind.isin("phone", "card", "ssn"), F.regexp_replace(mention, r"\D", ""))
        .when(kind == "person", F.concat(_gender(mention), F.lit(" "), F.lower(F.regexp_replace(mention, "^" + _TITLE, ""))))
        .when(kind == "ip", mention)
        .when(kind == "iban", F.replace(mention, F.lit(" "), F.lit("")))
        .when(kind == "ipv6", _all_groups(F.lower(mention)))
        .otherwise(F.lower(mention))
    )


def _all_groups(address: Column) -> Column:
    """An IPv6 address with all eight groups, without leading zeros."""
    before, after = (F.filter(F.split(F.split_part(address, F.lit("::"), F.lit(i)), ":"), lambda g: g != "") for i in (1, 2))
    zeros = F.array_repeat(F.lit("0"), F.lit(8) - F.size(before) - F.size(after))
    return F.array_join(F.transform(F.concat(before, zeros, after), lambda g: F.regexp_replace(g, "^0+(?=.)", "")), ":")


def _syllables(seed: Column, n: int) -> Column:
    """A name of ``n`` syllables, spelt by the hexadecimal digits of a hash."""
    consonants = F.translate(F.substring(seed, 1, n), "0123456789abcdef", "bdfgklmnprstvzmr")
    vowels = F.translate(F.substring(seed, 21, n), "0123456789abcdef", "aeiouaeiouaeioae")
    return F.concat(*[F.concat(F.substring(consonants, i, 1), F.substring(vowels, i, 1)) for i in range(1, n + 1)])


def _permuted(key: str, form: Column, left: Column, right: Column, left_size: Column, right_size: Column) -> Column:
    """A keyed permutation of the pairs ``left < left_size, right < right_size`` that leaves none in place.

    Each round adds to one half a hash of the other, and can so be undone.  Four
    rounds are done, then one half moves by at least one, then the four are undone.
    """
    start = F.struct(left.alias("l"), right.alias("r"), left_size.alias("ls"), right_size.alias("rs"))

    def turn(a: Column, i: Column) -> Column:
        on_left = i % 2 == 0
        other = F.when(on_left, a["r"]).otherwise(a["l"])
        seed = F.sha2(F.concat_ws("|", F.lit(key), form, F.abs(i).cast("string"), other.cast("string")).cast("binary"), 256)
        number = F.conv(F.substring(seed, 1, 15), 16, 10).cast("bigint")
        move = F.when(i == 0, number % (a["ls"] - 1) + 1).otherwise(number * F.signum(i).cast("bigint"))
        return F.struct(
            F.when(on_left, F.pmod(a["l"] + move, a["ls"])).otherwise(a["l"]).alias("l"),
            F.when(on_left, a["r"]).otherwise(F.pmod(a["r"] + move, a["rs"])).alias("r"),
            a["ls"].alias("ls"),
            a["rs"].alias("rs"),
        )

    return F.aggregate(F.array(*map(F.lit, [1, 2, 3, 4, 0, -4, -3, -2, -1])), start, turn)


def _then(value: Column, function) -> Column:
    """``function(value)`` with ``value`` computed once, however often the function uses it."""
    return F.element_at(F.transform(F.array(value), function), 1)


def _check_sum(digits: Column) -> Column:
    """Sum that the last digit of a card number makes a multiple of ten; ``digits`` are those before it."""
    places = F.split(F.reverse(digits), "")
    doubled = F.transform(places, lambda c, i: F.when(i % 2 == 0, F.translate(c, "0123456789", "0246813579")).otherwise(c).cast("int"))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d)


def _other_number(key: str, kind: Column, digits: Column) -> Column:
    """Another number of the same length.

    Telephone numbers keep their first digit, as the country code is not told apart.
    The last digit of a card number checks the others as well or badly as it did.
    """
    first = F.when(kind == "phone", F.substring(digits, 1, 1)).otherwise("")
    free = (
        F.when(kind == "phone", F.substring(digits, 2, 99))
        .when(kind == "card", F.left(digits, F.length(digits) - 1))
        .otherwise(digits)
    )

    def shuffled(free: Column) -> Column:
        half = F.ceil(F.length(free) / 2).cast("int")
        rest = F.length(free) - half
        size = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("bigint")
        left, right = F.left(free, half).cast("bigint"), F.concat(F.lit("0"), F.right(free, rest)).cast("bigint")
        form = F.concat_ws("|", kind, F.length(free).cast("string"), first)
        write = lambda p: F.concat(F.lpad(p["l"].cast("string"), half, "0"), F.lpad(p["r"].cast("string"), rest, "0"))
        return _then(_permuted(key, form, left, right, size(half), size(rest)), write)

    def checked(other: Column) -> Column:
        last = F.pmod(F.right(digits, F.lit(1)).cast("int") + _check_sum(F.left(digits, F.length(digits) - 1)) - _check_sum(other), F.lit(10))
        return F.concat(first, other, F.when(kind == "card", last.cast("string")).otherwise(""))

    return _then(_then(free, shuffled), checked)


def _other_address(key: str, address: Column) -> Column:
    """Another IPv4 address."""
    part = lambda i: F.split_part(address, F.lit("."), F.lit(i)).cast("bigint")
    size = F.lit(1 << 16).cast("bigint")
    other = _permuted(key, F.lit("ip"), part(1) * 256 + part(2), part(3) * 256 + part(4), size, size)
    return _then(other, lambda p: F.concat_ws(".", *[x.cast("string") for h in (p["l"], p["r"]) for x in (F.floor(h / 256), h % 256)]))


def _other_account(account: Column, digits: Column, letters: Column) -> Column:
    """Another IBAN of the same country and form, with the check digits it needs."""
    own = F.transform(
        F.split(F.substring(account, 5, 99), ""),
        lambda c, i: F.when(c.rlike(r"\d"), F.substring(digits, i + 1, 1)).otherwise(F.upper(F.substring(letters, i + 1, 1))),
    )
    country = F.left(account, F.lit(2))

    def checked(own: Column) -> Column:
        # Letters count as 10 to 35.
        rest = F.aggregate(
            F.split(F.concat(own, country, F.lit("00")), ""),
            F.lit(0),
            lambda a, c: F.when(c.rlike(r"\d"), a * 10 + F.ascii(c) - 48).otherwise(a * 100 + F.ascii(c) - 55) % 97,
        )
        return F.concat(country, F.lpad((F.lit(98) - rest).cast("string"), 2, "0"), own)

    return _then(F.array_join(own, ""), checked)


def _value(key: str, kind: Column, canonical: Column, attempt: Column) -> Column:
    """Canonical form of an entity's surrogate."""

    def hashed(*what: Column) -> Column:
        return F.sha2(F.concat_ws("|", F.lit(key), kind, *what, attempt.cast("string")).cast("binary"), 512)

    seed = hashed(canonical)
    digits = F.translate(seed, "abcdef", "739164")
    length = F.length(canonical)
    # In the range kept for documentation.
    groups = F.concat_ws(":", F.lit("2001:db8"), *[F.substring(seed, 4 * i + 1, 4) for i in range(6)])
    # Letters for letters and digits for digits; each further attempt is a digit longer.
    local = F.substring_index(canonical, "@", 1)
    letters = F.translate(seed, "0123456789abcdef", "etaoinshrdlucmfp")
    spelt = F.transform(
        F.split(local, ""),
        lambda c, i: F.when(c.rlike(r"\d"), F.substring(digits, i % 128 + 1, 1))
        .when(c.rlike(r"[\p{L}_]"), F.substring(letters, i % 128 + 1, 1))
        .otherwise(c),
    )
    site = F.conv(F.substring(hashed(F.substring_index(canonical, "@", -1)), 1, 3), 16, 10)
    email = F.concat(F.array_join(spelt, ""), F.substring(digits, F.lit(90), attempt), F.lit("@mail"), site, F.lit(".example.org"))
    names = F.split(canonical, " ")
    # Further attempts have longer names, so that there are always free ones.
    family = hashed(F.element_at(names, -1))
    family = F.when(attempt == 0, _syllables(family, 4)).otherwise(_syllables(family, 8))
    given = F.concat(
        _syllables(hashed(F.element_at(names, 2)), 2), F.when(F.element_at(names, 1) == "f", "na").otherwise("n")
    )
    person = F.concat_ws(" ", F.element_at(names, 1), F.when(F.size(names) > 2, given), family)
    prefix = F.regexp_extract(canonical, "^(sk-|ghp_|akia)?", 1)
    return (
        F.when(kind == "email", email)
        .when(kind == "ip", _other_address(key, canonical))
        .when(kind == "ipv6", F.regexp_replace(groups, ":0{1,3}", ":"))
        .when(kind == "iban", _other_account(canonical, digits, letters))
        .when(kind == "person", person)
        .when(kind == "token", F.rpad(F.concat(prefix, seed), length, seed))
        .otherwise(_other_number(key, kind, canonical))
    )


def _written(mention: Column, kind: Column, value: Column) -> Column:
    """A surrogate's canonical form in the format of the mention it replaces."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    number = F.aggregate(
        F.split(mention, ""),
        start,
        lambda a, c: F.when(
            c.rlike(r"[\dA-Z]"), F.struct(F.concat(a["text"], F.substring(value, a["next"], 1)).alias("text"), (a["next"] + 1).alias("next"))
        ).otherwise(F.struct(F.concat(a["text"], c).alias("text"), a["next"].alias("next"))),
        lambda a: a["text"],
    )
    family_only = mention.rlike("^" + _TITLE + r"\S+$")
    name = F.initcap(F.when(family_only, F.substring_index(value, " ", -1)).otherwise(F.substring_index(value, " ", -2)))
    script = (
        F.when(mention.rlike(r"\p{IsCyrillic}"), F.translate(name, _LATIN + _LATIN.upper(), _CYRILLIC + _CYRILLIC.upper()))
        .when(mention.rlike(r"\p{IsGreek}"), F.translate(name, _LATIN + _LATIN.upper(), _GREEK + _GREEK.upper()))
        .otherwise(name)
    )
    shouted = (mention == F.upper(mention)) & (mention != F.lower(mention))
    return (
        F.when(kind.isin("phone", "card", "ssn", "iban"), number)
        .when(kind == "person", F.concat(F.regexp_extract(mention, "^" + _TITLE, 0), script))
        .when(shouted, F.upper(value))
        .otherwise(value)
    )


def clashes(entities: DataFrame, key: str) -> DataFrame:
    """Entities that need another than their first surrogate: ``(kind, canonical, attempt)``.

    ``entities`` are ``(kind, canonical)``.  Surrogates end up distinct within a type,
    and none is an entity of the corpus, itself included.  Types with a permutation
    never need this and are left out.
    """
    entities = materialize(entities.where(~F.col("kind").isin(*PERMUTED)).distinct())
    tried = entities.withColumn("attempt", F.lit(0))
    real = entities.select("kind", F.col("canonical").alias("value"), F.struct(F.lit(-1).alias("attempt"), "canonical").alias("who"))
    while True:
        valued = tried.withColumn("value", _value(key, F.col("kind"), F.col("canonical"), F.col("attempt")))
        valued = materialize(valued.withColumn("who", F.struct("attempt", "canonical")))
        owners = valued.select("kind", "value", "who").unionByName(real).groupBy("kind", "value").agg(F.min("who").alias("owner"))
        checked = materialize(valued.join(owners, ["kind", "value"]))
        if checked.where("who != owner").isEmpty():
            return checked.where("attempt > 0").select("kind", "canonical", "attempt")
        tried = checked.select("kind", "canonical", F.when(F.expr("who != owner"), F.col("attempt") + 1).otherwise(F.col("attempt")).alias("attempt"))


def replace_entities(documents: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """Documents with every entity in their text replaced, and ``n_entities``, the number of mentions.

    Null texts stay null and have none.  A column ``n_entities`` is replaced.
    """
    text = F.col(text_column)
    mentions = F.when(text.rlike(_HINT), F.regexp_extract_all(text, F.lit(_ANY), F.lit(0)))
    mentions = F.coalesce(mentions, F.array().cast("array<string>"))
    entities = documents.select(F.explode(F.array_distinct(mentions)).alias("m")).select(_kind(F.col("m")).alias("kind"), "m")
    again = clashes(entities.select("kind", _canonical(F.col("kind"), F.col("m")).alias("canonical")), key)

    found = documents.withColumn("_mentions", mentions)
    if again.isEmpty():
        found = found.withColumn("_again", F.lit(None).cast("map<string,int>"))
    else:
        found = _with_exceptions(found, again)

    # One step at a time, so that each is computed once per mention.
    steps = F.transform("_mentions", lambda m: F.struct(m.alias("m"), _kind(m).alias("kind")))
    steps = F.transform(steps, lambda s: s.withField("canonical", _canonical(s["kind"], s["m"])))
    tries = lambda s: F.coalesce(F.element_at("_again", F.concat_ws("|", s["kind"], s["canonical"])), F.lit(0))
    steps = F.transform(steps, lambda s: s.withField("value", _value(key, s["kind"], s["canonical"], tries(s))))
    surrogates = F.transform(steps, lambda s: _written(s["m"], s["kind"], s["value"]))
    between = F.split(text, _ANY, -1)
    replaced = F.array_join(
        F.zip_with(between, surrogates, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), ""
    )
    kept = [c for c in documents.columns if c != "n_entities"]
    return found.select(
        *[F.when(F.size("_mentions") > 0, replaced).otherwise(text).alias(c) if c == text_column else F.col(c) for c in kept],
        F.size("_mentions").cast("bigint").alias("n_entities"),
    )


def _with_exceptions(found: DataFrame, again: DataFrame) -> DataFrame:
    """Add ``_again``, the attempts of those mentions that clashed, joined by the list of mentions.

    Texts without mentions get a hash of their own, so that they do not meet in one task.
    """
    lists = found.where(F.size("_mentions") > 0).select("_mentions").distinct()
    single = lists.select("_mentions", F.explode(F.array_distinct("_mentions")).alias("m"))
    single = single.withColumn("kind", _kind(F.col("m"))).withColumn("canonical", _canonical(F.col("kind"), F.col("m")))
    maps = (
        single.join(again, ["kind", "canonical"])
        .select("_mentions", F.concat_ws("|", "kind", "canonical").alias("entity"), "attempt")
        .distinct()
        .groupBy("_mentions")
        .agg(F.map_from_entries(F.collect_list(F.struct("entity", "attempt"))).alias("_again"))
        .select(F.xxhash64("_mentions").alias("_hash"), F.col("_mentions").alias("_same"), "_again")
    )
    maps = broadcast_if_small(materialize(maps))
    own = F.when(F.size("_mentions") > 0, F.xxhash64("_mentions")).otherwise(F.xxhash64(*found.columns[:-1]))
    match = (own == F.col("_hash")) & (F.col("_mentions") == F.col("_same"))
    return found.join(maps, match, "left").drop("_hash", "_same")


def surrogate_texts_job(spark: SparkSession, root: str, key: str = "tablewright") -> DataFrame:
    """All documents' texts with personal data replaced, and how many mentions each had."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return replace_entities(documents, key).select("doc_id", "n_entities", "text")
