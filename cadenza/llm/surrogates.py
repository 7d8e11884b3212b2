"""Replacing personal data and secrets by surrogates of the same kind and form.

An entity's surrogate follows from a secret key and the entity alone, so every mention gets
the same one, in whatever document. Digits become digits and letters become letters of the
same script and case. Surrogates are checked against each other and against all entities
that were found: a second entity with the same surrogate gets another. People are known by
their surname, so that "Mrs. Jane Miller" and "Mrs. Miller" stay one; given names have
surrogates of their own, so that people with one surname stay apart.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.tables import written

# Forms of address, with given names of the gender that each implies.
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Señora|Sra|Madame|Mme|Госпожа"
MALE_TITLES = "Mr|Herr|Señor|Sr|Monsieur|Господин"
FEMALE_NAMES = ["Anna", "Clara", "Elena", "Ines", "Julia", "Laura", "Marie", "Nora", "Sofia", "Vera"]
MALE_NAMES = ["Adam", "Bruno", "David", "Emil", "Felix", "Jonas", "Leo", "Martin", "Oscar", "Paul"]
CYRILLIC_FEMALE_NAMES = ["Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "София"]
CYRILLIC_MALE_NAMES = ["Антон", "Борис", "Виктор", "Игорь", "Максим", "Олег", "Павел", "Юрий"]

# Words before a secret, in any case, also as the end of a name such as DB_PASSWORD.
SECRET_WORDS = "(?i:token|password|passwd|secret|api_key)"

# What counts as an entity, by kind; where two could begin, the earlier kind wins. An address
# begins where its run of characters does, or right after another entity, and no step is taken
# back: so a long run is read once, whatever it holds.
PATTERNS = {
    "email": r"(?:\G|(?<![\p{L}\p{N}._%+-]))[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "person": rf"\b(?:{FEMALE_TITLES}|{MALE_TITLES})\b\.? \p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?",
    "secret": r"\bAKIA[0-9A-Z]{16}\b|(?<=(?<![\p{L}\p{N}])" + SECRET_WORDS
              + r"[ ]{0,2}[=:][ ]{0,2}[\"']?)[\p{L}\p{N}+/_.-]{8,}",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}\b"
             # Without a country code: (212) 555-0147, 212-555-0147, 020 7946 0958, 01 23 45 67 89.
             r"|(?<![\p{L}\p{N}]|\d[.,/-])(?:\(\d{2,5}\) ?\d{3,4}[ .-]?\d{2,4}(?:[ .-]?\d{2,4})?"
             r"|\d{3}[ .-]\d{3}[ .-]\d{4}|0\d(?:[ .]\d{2}){4}"
             r"|(?=(?:[ /-]?\d){9})0\d{1,4}[ /-]\d{3,4}(?:[ -]?\d{2,4}){1,3})\b(?!/)",
    "ip": r"\b\d{1,3}(?:\.\d{1,3}){3}\b",
    "number": r"\b\d{3}-\d{2}-\d{4}\b|\b\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}\b"
              r"|\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}\b",
}
ENTITY = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())
# A cheap test that every text with an entity passes.
HINT = rf"[0-9@]|{SECRET_WORDS}|(?:{FEMALE_TITLES}|{MALE_TITLES})\.? "
# A surrogate has the length of its entity at first. Where none is free after so many attempts,
# each further one is a character longer, so that any number of entities finds room.
SAME_LENGTH = 4
# Only addresses of machines cannot grow; more of them than four numbers can tell apart fail here.
MOST_ATTEMPTS = 50
KEY_SETTING = "spark.cadenza.surrogates.secret"

LATIN, CYRILLIC, GREEK = "abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшщэюя", "αβγδεζηθικλμνξοπρστυφχψω"


def surrogate_key(spark: SparkSession) -> str:
    """The secret key of the Spark setting ``spark.cadenza.surrogates.secret``. Without one, a
    new random key, so that surrogates agree within a run and not from run to run."""
    return (spark.conf.get(KEY_SETTING, None) or spark.sparkContext.getConf().get(KEY_SETTING, None)
            or secrets.token_hex(32))


def kind_of(entity: Column) -> Column:
    return F.coalesce(*(F.when(entity.rlike(rf"^(?:{pattern})$"), F.lit(kind))
                        for kind, pattern in PATTERNS.items() if kind != "secret"),
                      F.lit("secret"))


def identity_of(entity: Column, kind: Column) -> Column:
    """What makes two mentions one entity: case aside, the whole; for persons, the surname; for
    given names after a form of address, the name and the gender."""
    last = F.element_at(F.split(entity, " "), -1)
    return F.concat(kind, F.lit(":"), F.lower(
        F.when(kind == "person", last)
        .when(kind == "given", F.concat(_is_female(entity).cast("string"), F.lit(":"), last))
        .otherwise(entity)))


def _is_female(entity: Column) -> Column:
    return entity.rlike(rf"^(?:{FEMALE_TITLES})\b")


def addressed(entity: Column) -> Column:
    """The form of address and the given name of a person with both; null for others."""
    words = F.split(entity, " ")
    return F.when(F.size(words) > 2, F.concat_ws(" ", F.get(words, F.lit(0)), F.get(words, F.lit(1))))


def _number(digest: Column, position: Column | int, below: int) -> Column:
    """A number under ``below`` from a place in a hexadecimal digest."""
    place = F.lit(position) if isinstance(position, int) else position
    return (F.conv(F.substring(digest, F.pmod(place * 5, F.lit(120)) + 1, F.lit(7)), 16, 10)
            .cast("long") % below).cast("int")


def _pick(choices: str | list[str], at: Column) -> Column:
    if isinstance(choices, str):
        return F.substring(F.lit(choices), at + 1, F.lit(1))
    return F.element_at(F.array(*map(F.lit, choices)), at + 1)


def _same_form(text: Column, digest: Column) -> Column:
    """Every letter and digit replaced by another of its script and case."""
    is_hex = text.rlike("(?i)^(?=.*[0-9])[0-9a-f]+$")

    def other(char: Column, at: Column) -> Column:
        small = F.lower(char)
        letter = (F.when(is_hex, _pick(LATIN[:6], _number(digest, at, 6)))
                  .when(small.rlike(r"\p{IsCyrillic}"), _pick(CYRILLIC, _number(digest, at, len(CYRILLIC))))
                  .when(small.rlike(r"\p{IsGreek}"), _pick(GREEK, _number(digest, at, len(GREEK))))
                  .when(small.rlike(r"\p{IsLatin}"), _pick(LATIN, _number(digest, at, len(LATIN))))
                  .otherwise(char))
        return (F.when(char.rlike(r"\d"), _number(digest, at, 10).cast("string"))
                .when(char != small, F.upper(letter)).otherwise(letter))

    return F.array_join(F.transform(F.split(text, ""), other), "")


def given_name(person: Column, attempt: Column, key: str) -> Column:
    """A given name of the gender and script of ``addressed``; each attempt joins one more."""
    given = F.element_at(F.split(person, " "), -1)
    digest = F.sha2(F.concat(F.lit(key + "|"), F.lower(given)), 512)
    female, cyrillic = _is_female(person), given.rlike(r"\p{IsCyrillic}")

    def name(at: Column) -> Column:
        return (F.when(female & cyrillic, _pick(CYRILLIC_FEMALE_NAMES, _number(digest, at, 8)))
                .when(cyrillic, _pick(CYRILLIC_MALE_NAMES, _number(digest, at, 8)))
                .when(female, _pick(FEMALE_NAMES, _number(digest, at, 10)))
                .otherwise(_pick(MALE_NAMES, _number(digest, at, 10))))

    return F.array_join(F.transform(F.sequence(F.lit(0), attempt), name), "-")


def surrogate(entity: Column, kind: Column, attempt: Column, key: str,
              given_attempt: Column | None = None) -> Column:
    """The replacement of an entity; each ``attempt`` gives another, and each
    ``given_attempt`` another given name of a person."""
    digest = F.sha2(F.concat(F.lit(key + "|"), attempt.cast("string"), F.lit("|"),
                             identity_of(entity, kind)), 512)
    words = F.split(entity, " ")

    def same_form(text: Column) -> Column:
        more = F.greatest(attempt - SAME_LENGTH, F.lit(0))
        return _same_form(F.concat(text, F.repeat(F.right(text, F.lit(1)), more)), digest)

    given = F.concat_ws(" ", F.get(words, F.lit(0)), given_name(entity, attempt, key))
    person = F.concat_ws(" ", F.get(words, F.lit(0)),
                         F.when(F.size(words) > 2, given_name(
                             addressed(entity), F.lit(0) if given_attempt is None else given_attempt,
                             key)),
                         same_form(F.element_at(words, -1)))
    host = F.concat(*(_pick(LATIN, _number(digest, 17 + i, 26)) for i in range(6)))
    email = F.concat(same_form(F.substring_index(entity, "@", 1)), F.lit("@"), host,
                     F.lit(".example."), F.substring_index(entity, ".", -1))
    ip = F.concat_ws(".", *((_number(digest, i, 254) + 1).cast("string") for i in range(4)))
    prefix = F.regexp_extract(entity, r"^(?:AKIA|\+\d{1,3}(?=[ .(-])|[A-Z]{2}(?=\d{2})|0(?=\d{1,4}[ /.-]))", 0)
    rest = F.substring(entity, F.length(prefix) + 1, F.length(entity))
    return (F.when(kind == "person", person).when(kind == "given", given).when(kind == "email", email).when(kind == "ip", ip)
            .otherwise(F.concat(prefix, same_form(rest))))


def settled(entities: DataFrame, key: str) -> DataFrame:
    """``identity, attempt`` of all distinct entities (``identity, entity, kind``), such that
    no two share a surrogate and none has one that is itself an entity. Given names alone may
    be those of others: with another surname they tell nothing."""
    entities = written(entities.groupBy("identity").agg(
        F.min("entity").alias("entity"), F.first("kind").alias("kind"))
        .withColumn("attempt", F.lit(0)), "entities")
    for _ in range(MOST_ATTEMPTS):
        named = entities.withColumn("taken", identity_of(
            surrogate(F.col("entity"), F.col("kind"), F.col("attempt"), key), F.col("kind")))
        # An entity's own text is held by no surrogate: the empty holder comes first.
        holders = (named.select("taken", F.col("identity").alias("holder"))
                   .union(entities.filter("kind <> 'given'").select("identity", F.lit("")))
                   .groupBy("taken").agg(F.min("holder").alias("holder"), F.count("*").alias("n"))
                   .filter("n > 1"))
        clashes = written(named.join(holders, "taken").filter("identity <> holder")
                          .select("identity", F.lit(1).alias("more")), "surrogate-clashes")
        if clashes.isEmpty():
            return entities.select("identity", "attempt")
        entities = written(entities.join(clashes, "identity", "left").withColumn(
            "attempt", F.col("attempt") + F.coalesce("more", F.lit(0))).drop("more"), "entities")
    raise RuntimeError(f"surrogates still clash after {MOST_ATTEMPTS} attempts")


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every entity in ``text`` replaced; other columns stay as they are.

    Texts without an entity, null and empty ones included, are returned unchanged, and
    repeated rows are changed alike. An empty table gives no rows. A text may be of any
    length. Keep ``key`` secret: with it, surrogates can be recomputed from guesses. Spark's
    event logs hold it as part of the plans.
    """
    text = F.col("text")
    private = F.coalesce(text.rlike(HINT) & text.rlike(ENTITY), F.lit(False))
    mentions = written(
        docs.filter(private).select(F.md5("text").alias("mark"), "text").dropDuplicates(["mark"])
        .select("mark", F.posexplode(F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)))
                .alias("at", "entity"))
        .withColumn("kind", kind_of(F.col("entity")))
        .withColumn("identity", identity_of(F.col("entity"), F.col("kind"))), "mentions")
    people = mentions.withColumn("person", addressed(F.col("entity"))).filter(
        "kind = 'person' and person is not null").withColumn(
        "given", identity_of(F.col("person"), F.lit("given")))
    attempts = settled(mentions.select("identity", "entity", "kind").union(
        people.select("given", "person", F.lit("given"))), key)
    # Given names are looked up for those who have one, and not for all mentions.
    given = people.join(attempts.select(F.col("identity").alias("given"),
                                        F.col("attempt").alias("given_attempt")), "given")
    others = mentions.filter((F.col("kind") != "person") | addressed(F.col("entity")).isNull())
    named = (others.withColumn("given_attempt", F.lit(0))
             .unionByName(given.drop("given", "person")).join(attempts, "identity")
             .withColumn("name", surrogate(F.col("entity"), F.col("kind"), F.col("attempt"), key,
                                           F.col("given_attempt")))
             .groupBy("mark").agg(F.sort_array(F.collect_list(F.struct("at", "name")))
                                  .alias("names")))
    between = F.split("row.text", ENTITY, -1)
    replaced = F.array_join(F.transform(between, lambda part, at: F.concat(
        part, F.coalesce(F.get(F.col("names.name"), at), F.lit("")))), "")
    changed = (docs.filter(private).select(F.struct("*").alias("row"), F.md5("text").alias("mark"))
               .join(named, "mark")
               .select(*((replaced if name == "text" else F.col("row")[name]).alias(name)
                         for name in docs.columns)))
    return docs.filter(~private).unionByName(changed)
