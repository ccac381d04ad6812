"""Personal data and secrets replaced by consistent surrogates.

E-mail addresses, phone numbers, card and account numbers, network addresses, secrets and
names of persons are found by one pattern.  Each is replaced by a made-up value of the same
kind: digits stay digits, letters keep their case, punctuation stays in place, names keep
their gender and script.  A surrogate depends only on a secret key and on the normalized
value, so every mention of a value gets the same surrogate in all documents.

Two values could get the same surrogate, or one that is another person's real value.  All
distinct values are therefore checked, and those that collide get the next surrogate until
none does.  Surnames and given names are checked each on their own, so that relatives keep one
surname and stay different persons.  Everything runs as Spark expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.frames import small_side, stored
from .tables import bind

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
ADDRESS = rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)"
_HEX = "[0-9A-Fa-f]{1,4}"
ADDRESS_6 = rf"(?<![\p{{L}}\p{{N}}:])(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})(?![\p{{L}}\p{{N}}:])"
CARD = r"(?<![\d-])(?:\d{4}[ -]?){3}\d{4}(?![\d-])"
PHONE = r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)|(?<![\d.,])0\d{2,4}[ /-]\d{6,8}(?!\d)"
NATIONAL_ID = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
ACCOUNT = r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])"
SECRET_NAME = r"(?i:password|passwd|secret|token|api_?key)\s{0,2}[=:]\s{0,2}[\"']?"
# Keys that begin with their kind, tokens behind "Bearer" and the inside of private key blocks.
KEY_START = "A[KS]IA|gh[oprsu]_"
SECRET = rf"(?<!\p{{L}}){SECRET_NAME}[^\s\"'=:,;]{{8,}}|(?<![\p{{L}}\p{{N}}])(?:{KEY_START})[A-Za-z0-9]{{16,}}(?![\p{{L}}\p{{N}}])" \
         r"|(?<=[Bb]earer )[\w.~+/=-]{16,}|(?<=PRIVATE KEY-----)[^-]{16,}(?=-----END)"

# Titles and given names by gender; the first two lists are Latin, the last two Cyrillic.
TITLES = {"male": "Mr Herr Monsieur Señor".split(), "female": "Mrs Ms Miss Frau Madame Mme Señora".split(),
          "мужской": ["господин"], "женский": ["госпожа"]}
GIVEN_NAMES = {
    "male": "James Robert John Michael David William Thomas Daniel Peter Paul Hans Pierre Carlos José Luis Juan".split(),
    "female": "Mary Patricia Jennifer Linda Elizabeth Susan Sarah Anna Laura Emma Sophie Claire Carmen Lucía Ingrid Julia".split(),
    "мужской": "Иван Алексей Дмитрий Сергей Андрей Николай Михаил Павел".split(),
    "женский": "Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана".split(),
}
# Syllables that made-up surnames are put together from.
SYLLABLES = {"latin": "bar den fal gor hin kel lam mor nes pol rud sel tar vin wex zan".split(),
             "cyrillic": "бар ден фал гор кин лем мор нес пол руд сел тар вин зан жук чер".split()}
_SURNAME = r"\p{Lu}[\p{L}'’-]++"
_TITLED = "|".join(t for titles in TITLES.values() for t in titles)
_GIVEN = "|".join(n for names in GIVEN_NAMES.values() for n in names)
PERSON = rf"(?=\p{{Lu}}|г)(?<!\p{{L}})(?:(?:{_TITLED})\.? (?:{_SURNAME} )?{_SURNAME}|(?:{_GIVEN}) {_SURNAME})"

KINDS = {"email": EMAIL, "secret": SECRET, "address": ADDRESS, "address_6": ADDRESS_6, "card": CARD, "account": ACCOUNT, "phone": PHONE,
         "national_id": NATIONAL_ID, "person": PERSON}
ENTITY = "|".join(f"(?:{p})" for p in KINDS.values())
GIVEN = "given:"  # starts the entities of given names


def has_personal_data(text: Column) -> Column:
    """True where ENTITY matches.  All kinds but names need a digit, one of three signs or
    the start of a key, which most texts lack and which are found much faster."""
    return F.coalesce((text.rlike(f"[0-9@=:]|{KEY_START}|[Bb]earer |PRIVATE KEY") & text.rlike(ENTITY)) | text.rlike(PERSON), F.lit(False))


def _kind(value: Column) -> Column:
    """The kind of a value that ENTITY has matched."""
    whole = lambda p: value.rlike(f"^(?:{p})$")
    return F.when(value.contains("@") & whole(EMAIL), "email").when(whole(ADDRESS), "address").when(whole(ADDRESS_6), "address_6").when(whole(CARD), "card") \
        .when(whole(NATIONAL_ID), "national_id").when(whole(PHONE), "phone").when(whole(ACCOUNT), "account") \
        .when(whole(PERSON), "person").otherwise("secret")


def _normal(value: Column, kind: Column) -> Column:
    """What all spellings of one value share: its letters and digits in lower case, the last
    ten digits of a phone number, a person's surname."""
    plain = F.lower(F.regexp_replace(value, r"[^\p{L}\p{N}]", ""))
    return F.when(kind == "address", value).when(kind == "phone", F.right(plain, F.lit(10))).when(kind == "person", F.lower(F.regexp_extract(value, r"\S+$", 0))) \
        .when(kind == "email", F.lower(value)).when(kind == "secret", F.regexp_replace(value, f"^{SECRET_NAME}", "")).otherwise(plain)


def _digest(key: str, kind: Column, normal: Column, attempt: Column) -> Column:
    """128 hexadecimal digits that only the key's holder can compute."""
    return F.sha2(F.concat_ws("\x1f", F.lit(key), kind, normal, attempt.cast("string"), F.lit(key)), 512)


def _number(digest: Column, place: Column | int) -> Column:
    """A number from 0 to 4095 out of the digest, another one for each of 40 places."""
    at = F.pmod(F.lit(place) if isinstance(place, int) else place, F.lit(40)) * 3 + 1
    return F.conv(F.substring(digest, at, F.lit(3)), 16, 10).cast("int")


def _pick(choices: list[str], number: Column) -> Column:
    return F.get(F.array(*[F.lit(c) for c in choices]), F.pmod(number, F.lit(len(choices))))


def _restyled(value: Column, digest: Column) -> Column:
    """New letters and digits in the value's own format, counted from its end.

    Hexadecimal values stay hexadecimal, and letters stay in their script.
    """
    n_letters = F.when(value.rlike("^[0-9a-f]{8,}$") | value.rlike(f"^(?:{ADDRESS_6})$"), 6).otherwise(26)

    def letter(c: Column, n: Column, letters: Column) -> Column:
        latin = F.chr(F.lit(97) + F.pmod(n, letters))
        cyrillic = F.substring(F.lit("абвгдежзиклмнопрстуфхцчшщэюя"), F.pmod(n, F.lit(28)) + 1, F.lit(1))
        new = F.when(c.rlike(r"\p{IsCyrillic}"), cyrillic).otherwise(latin)
        return F.when(c.rlike(r"\p{Lu}"), F.upper(new)).otherwise(new)

    def step(state: Column, c: Column, letters: Column) -> Column:
        n = _number(digest, state["place"])
        new = F.when(c.rlike("[0-9]"), F.pmod(n, F.lit(10)).cast("string")).when(c.rlike(r"\p{L}"), letter(c, n, letters))
        return F.struct(F.concat(F.coalesce(new, c), state["done"]).alias("done"),
                        (state["place"] + F.when(new.isNull(), 0).otherwise(1)).alias("place"))

    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("place"))
    return bind(n_letters, lambda letters: F.aggregate(
        F.split(F.reverse(value), ""), start, lambda state, c: step(state, c, letters), lambda state: state["done"]))


def _valid_card(number: Column) -> Column:
    """A card number with its last digit set so that the digits pass the usual (Luhn) check."""
    def weighted(d: Column, i: Column) -> Column:
        twice = 2 * d.cast("int")
        return F.when(i % 2 == 0, F.when(twice > 9, twice - 9).otherwise(twice)).otherwise(d.cast("int"))

    digits = F.split(F.reverse(F.regexp_replace(F.substr(number, F.lit(1), F.length(number) - 1), "[^0-9]", "")), "")
    total = F.aggregate(F.transform(digits, weighted), F.lit(0), lambda a, b: a + b)
    return F.concat(F.substr(number, F.lit(1), F.length(number) - 1), F.pmod(-total, F.lit(10)).cast("string"))


def _valid_account(number: Column) -> Column:
    """An international account number with check digits that leave 1 when divided by 97."""
    moved = F.split(F.concat(F.regexp_replace(F.substr(number, F.lit(5)), " ", ""), F.left(number, F.lit(2)), F.lit("00")), "")
    rest = F.aggregate(moved, F.lit(0), lambda r, c: F.when(c.rlike("[0-9]"), r * 10 + F.ascii(c) - 48).otherwise(r * 100 + F.ascii(c) - 55) % 97)
    return F.concat(F.left(number, F.lit(2)), F.lpad((98 - rest).cast("string"), 2, "0"), F.substr(number, F.lit(5)))


def _given_name(value: Column) -> Column:
    """The entity of a person's given name: its gender and script, and the name in lower case.
    Null for other values and for persons without a given name."""
    def named(words: Column) -> Column:
        word, title = F.get(words, F.size(words) - 2), F.regexp_replace(F.get(words, F.lit(0)), r"\.$", "")
        group = F.lit(None).cast("string")
        for gender, names in reversed(GIVEN_NAMES.items()):
            group = F.when(word.isin(names) | title.isin(TITLES[gender]), gender).otherwise(group)
        is_title = (F.size(words) == 2) & title.isin([t for x in TITLES.values() for t in x])
        return F.when((F.size(words) > 1) & ~is_title, F.concat(F.lit(GIVEN), group, F.lit(":"), F.lower(word)))

    return F.when(value.rlike(f"^(?:{PERSON})$"), bind(F.split(value, " "), named))


def _new_given_name(entity: Column, attempt: Column, key: str) -> Column:
    """The surrogate of a given name's entity: another name of its gender and script.

    Every further attempt joins one more name by a hyphen, so there are enough for any number
    of given names.
    """
    def made(digest: Column) -> Column:
        new = F.lit(None).cast("string")
        for gender, names in GIVEN_NAMES.items():
            others = F.filter(F.array(*[F.lit(n) for n in names]), lambda n: F.lower(n) != F.substring_index(entity, ":", -1))
            picked = bind(others, lambda o: F.array_join(F.transform(
                F.sequence(F.lit(0), attempt), lambda i: F.get(o, F.pmod(_number(digest, i), F.size(o)))), "-"))
            new = F.when(entity.startswith(f"{GIVEN}{gender}:"), picked).otherwise(new)
        return new

    return bind(_digest(key, F.lit("given"), entity, attempt), made)


def _new_person(value: Column, digest: Column, key: str, given_attempt: Column) -> Column:
    """Titles stay; given names change within gender and script, surnames within the script.

    A given name's surrogate depends on that name alone and the surname's on the surname,
    so that "Anna Smith" and "Mrs Smith" stay recognizable as one family name.
    """
    def surname(word: Column) -> Column:
        made = lambda script: F.initcap(F.concat(*[_pick(SYLLABLES[script], _number(digest, i)) for i in range(5)]))
        return F.when(word.rlike(r"\p{IsCyrillic}"), made("cyrillic")).otherwise(made("latin"))

    given = bind(_given_name(value), lambda entity: _new_given_name(entity, given_attempt, key))

    def part(word: Column, i: Column, words: Column, given: Column) -> Column:
        return F.when(i == F.size(words) - 1, surname(word)).when(i == F.size(words) - 2, F.coalesce(given, word)).otherwise(word)

    return bind(given, lambda g: bind(F.split(value, " "), lambda words: F.array_join(
        F.transform(words, lambda w, i: part(w, i, words, g)), " ")))


def surrogate(value: Column, attempt: Column, key: str, given_attempt: Column | None = None) -> Column:
    """The surrogate of one found value at the given attempt; a person's given name has its own."""
    given_attempt = F.lit(0) if given_attempt is None else given_attempt

    def of_kind(kind: Column) -> Column:
        def made(digest: Column) -> Column:
            # Private network addresses and reserved mail domains belong to nobody.
            octets = F.concat_ws(".", F.lit("10"), *[F.pmod(_number(digest, i), F.lit(256)).cast("string") for i in range(3)])
            mail = F.concat(_restyled(F.substring_index(value, "@", 1), digest), F.lit("@mail"),
                            F.pmod(_number(digest, 39), F.lit(1000)).cast("string"), F.lit(".example.net"))
            prefix = F.when(kind == "card", F.left(value, F.lit(1))).when(kind == "phone", F.regexp_extract(value, r"^\+\d{1,3}(?=[ .-])", 0)) \
                .when(kind == "account", F.left(value, F.lit(2))).when(kind == "secret", F.regexp_extract(value, f"^(?:{SECRET_NAME}|{KEY_START})", 0)).otherwise("")
            restyled = F.concat(prefix, _restyled(F.substr(value, F.length(prefix) + 1), digest))
            rest = bind(restyled, lambda new: F.when(kind == "card", _valid_card(new)).when(kind == "account", _valid_account(new)).otherwise(new))
            return F.when(kind == "email", mail).when(kind == "address", octets) \
                .when(kind == "person", _new_person(value, digest, key, given_attempt)).otherwise(rest)

        return bind(_digest(key, kind, _normal(value, kind), attempt), made)

    return bind(_kind(value), of_kind)


def _entity_key(value: Column) -> Column:
    """What a value is known by: its kind and its normalized form."""
    return bind(value, lambda v: bind(_kind(v), lambda kind: F.concat_ws(":", kind, _normal(v, kind))))


def colliding_values(values: DataFrame, key: str) -> DataFrame:
    """Attempts above 0 that keep all surrogates apart: (entity, attempt).

    ``values`` has one row per distinct value: entity, and value, one of its spellings.  In each round
    the values whose surrogate equals another's, but for the first, or equals a real value
    move on to their next attempt.  Given names have an entity alone.  Their surrogates may be
    other people's given names, as the surname beside them is nobody's.
    """
    state = stored(values.withColumn("attempt", F.lit(0)), "surrogate-values")
    while True:
        made = state.withColumn("made", F.when(F.col("entity").startswith(GIVEN), _new_given_name(F.col("entity"), F.col("attempt"), key))
                                .otherwise(_entity_key(surrogate(F.col("value"), F.col("attempt"), key))))
        first = made.groupBy("made").agg(F.min("entity").alias("owner"), F.count("*").alias("n")).where(F.col("n") > 1)
        shared = made.join(first, "made").where(F.col("entity") != F.col("owner")).select("entity")
        real = made.join(values.select(F.col("entity").alias("made")), "made", "left_semi").select("entity")
        clashes = stored(shared.union(real).distinct(), "surrogate-clashes")
        if clashes.isEmpty():
            return state.where(F.col("attempt") > 0).select("entity", "attempt")
        moved = clashes.withColumn("more", F.lit(1))
        state = stored(state.join(moved, "entity", "left").select(
            "entity", "value", (F.col("attempt") + F.coalesce("more", F.lit(0))).alias("attempt")), "surrogate-values")


def replace_personal_data(documents: DataFrame, key: str, count_column: str | None = None) -> DataFrame:
    """The documents with every found value replaced, all columns kept.

    ``key`` is the secret that makes surrogates unguessable; the same key gives the same
    surrogates in every run in which the same values collide.  A column n_chars of whole numbers is
    set to the new length.  ``count_column`` adds the number of replaced values.  Null texts
    stay null, and texts without such values stay as they are.  Names that start with _surrogate are reserved.
    """
    found = F.regexp_extract_all("text", F.lit(ENTITY), 0)
    mentions = stored(documents.where(has_personal_data(F.col("text"))).select("doc_id", F.explode(found).alias("value"))
                      .select("doc_id", "value", F.explode(F.array_compact(F.array(
                          _entity_key(F.col("value")), _given_name(F.col("value"))))).alias("entity")), "surrogate-mentions")
    attempts = colliding_values(mentions.groupBy("entity").agg(F.min("value").alias("value")), key)
    of_document = stored(mentions.join(small_side(attempts), "entity").groupBy(F.col("doc_id").alias("_surrogate_id")).agg(
        F.map_from_entries(F.collect_set(F.struct("entity", "attempt"))).alias("_surrogate_attempts")), "surrogate-attempts")

    def replaced(values: Column) -> Column:
        attempt = lambda v, entity: F.when(F.col("_surrogate_attempts").isNull(), 0).otherwise(
            F.coalesce(F.try_element_at("_surrogate_attempts", entity(v)), F.lit(0)))
        new = F.transform(values, lambda v: surrogate(v, attempt(v, _entity_key), key, attempt(v, _given_name)))
        pieces = F.zip_with(F.split("text", ENTITY, -1), new, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit(""))))
        return F.struct(F.array_join(pieces, "").alias("text"), F.size(values).alias("n"))

    changed = F.when(has_personal_data(F.col("text")), bind(found, replaced)).otherwise(F.struct(F.col("text").alias("text"), F.lit(0).alias("n")))
    columns = [F.col("_surrogate_new.text").alias("text") if c == "text" else
               F.length("_surrogate_new.text").cast(documents.schema[c].dataType).alias(c) if c == "n_chars" else F.col(c)
               for c in documents.columns]
    if count_column:
        columns.append(F.col("_surrogate_new.n").alias(count_column))
    return documents.join(small_side(of_document), F.col("doc_id").eqNullSafe(F.col("_surrogate_id")), "left") \
        .withColumn("_surrogate_new", changed).select(*columns)
