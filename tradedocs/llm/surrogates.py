"""Replace personal data by keyed surrogates, in native column expressions.

Every entity found gets a stand-in of its own type: digits stay digits, vowels and
consonants of each script stay such, and case, length and punctuation are kept.  A
name keeps its title and last letters, which carry its gender.  A stand-in depends
on the key and the entity alone, so an entity reads the same wherever it occurs: each
word of a name has its own, with any title or none, and a number has the same digits
however it is written.  No letter stays, but for the last of each word of a name.  Names are
found by a title or by words that introduce them; where one stands in a text, its
words are also replaced there without either.
Two entities never share a stand-in, and none is an entity that the table holds:
clashes are found before anything is replaced, and get another draw.  What clashes again
and again gets a longer stand-in, so there are always enough of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradedocs.session import stash

TITLE = r"(?:Mr|Mrs|Ms|Miss|Herrn?|Frau|Monsieur|Mme|Madame|Señora?|Sra?|Г-жа|Г-н)\.? "
#: Words that introduce a name.
INTRODUCTION = r"(?:my name is|mein Name ist|ich heiße|je m'appelle|me llamo|mi nombre es|меня зовут)"
NAME = r"\p{Lu}[\p{Ll}\p{M}]+(?:[ -]\p{Lu}[\p{Ll}\p{M}]+)?"
#: What is looked for, in the order in which a match's type is decided.
KINDS = {
    "email": r"[\p{L}\p{N}._%+-]*[\p{L}\p{N}]@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "secret": r"\b(?:[0-9a-f]{32,}|[0-9A-F]{32,}|AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk-[A-Za-z0-9]{20,})\b",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?<=\d)\b",
    "card": r"(?<![\d+])\d(?:[ -]?\d){12,18}(?!\d)",
    "phone": r"(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){3,5}(?!\d)|(?<!\d)\d{3}[.-]\d{3}[.-]\d{4}(?!\d)"
    r"|(?<![\d.,-])0(?:\d{2,4}[ /-]\d{3,4}[ -]?\d{3,4}|\d(?:[ .]\d{2}){4})(?![\d-])",
    "id_number": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "name": rf"(?=\p{{Lu}})(?:(?<![\p{{L}}\p{{N}}]){TITLE}|(?<=(?<!\p{{L}})(?iu:{INTRODUCTION}) )){NAME}",
}
ENTITY = "|".join(KINDS.values())
#: A name without a title.
UNTITLED = r"^\p{Lu}[\p{Ll}\p{M}]+(?:[ -]\p{Lu}[\p{Ll}\p{M}]+)*$"
#: What may stand between the digits of a number, and how many digits it has without a country's code.
BETWEEN, NATIONAL = " .-()+", 10

#: Letters and digits that stand in for one another.
CLASSES = (
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "àâéèêëîïôöùûüäáíóú",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ", "αεηιουω", "βγδζθκλμνξπρστφχψ",
)
#: Those that occur in numbers, secrets and hosts.
ASCII = CLASSES[:5]
#: Further letters by script and case: a pattern, and the first and last of the letters drawn for it.
SCRIPTS = (
    (r"[\p{IsLatin}&&\p{Lu}]", "À", "Ö"), (r"\p{IsLatin}", "à", "ö"),
    (r"[\p{IsCyrillic}&&\p{Lu}]", "А", "Я"), (r"\p{IsCyrillic}", "а", "я"),
    (r"[\p{IsGreek}&&\p{Lu}]", "Α", "Ρ"), (r"\p{IsGreek}", "α", "ρ"),
    (r"[\p{IsArmenian}&&\p{Lu}]", "Ա", "Ֆ"), (r"\p{IsArmenian}", "ա", "ֆ"),
    (r"\p{IsHan}", "一", "俿"), (r"\p{IsHiragana}", "か", "ぢ"), (r"\p{IsKatakana}", "カ", "ヂ"),
    (r"\p{IsHangul}", "가", "깋"), (r"\p{IsArabic}", "ب", "غ"), (r"\p{IsHebrew}", "א", "ת"),
    (r"\p{IsDevanagari}", "क", "न"), (r"\p{IsThai}", "ก", "ฮ"), (r"\p{IsGeorgian}", "ა", "ჰ"),
    (r"\p{Lu}", "A", "Z"), (r"\p{L}", "a", "z"),
)
#: Draws after which a stand-in that still clashes gets one more character.
PATIENCE = 8


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def kind(entity: Column) -> Column:
    """The type of a string that ENTITY matches, or of a name without its title."""
    known = [F.when(entity.rlike(f"^(?:{p})$"), k) for k, p in KINDS.items()]
    return F.coalesce(*known, F.when(entity.rlike(UNTITLED), "name"), F.lit("other"))


def identity(entity: Column, of: Column) -> Column:
    """What all ways to write an entity of type ``of`` have in common."""
    bare = F.lower(F.translate(entity, BETWEEN, ""))
    return (
        F.when(of == "phone", F.right(bare, F.lit(NATIONAL)))
        .when(of.isin("card", "iban", "id_number"), bare)
        .otherwise(F.lower(entity))
    )


def _drawn(
    text: Column, seed: Column, classes: tuple[str, ...], keep: Callable[[Column], Column] | None = None, number: bool = False
) -> Column:
    """``text`` with each letter and digit replaced by another of its class, by digits of the seed's hash.

    The characters of a number count from its end, without those between them.
    """
    def one(c: Column, i: Column, digest: Column) -> Column:
        at = F.length(F.translate(F.substr(text, i + 2), BETWEEN, "")) if number else i
        draw = F.conv(F.substr(digest, F.pmod(at * 3, F.lit(124)) + 1, F.lit(4)), 16, 10).cast("int")
        known = [F.when(F.lit(s).contains(c), s) for s in classes]
        script = [] if classes is not CLASSES else [F.when(c.rlike(p), "".join(map(chr, range(ord(a), ord(z) + 1)))) for p, a, z in SCRIPTS]
        other = lambda s: F.when(s.isNull(), c).otherwise(  # a step of less than once around never ends at c
            F.substr(s, F.pmod(F.position(c, s) + draw % (F.length(s) - 1), F.length(s)) + 1, F.lit(1))
        )
        drawn = _let(F.coalesce(*known, *script), other)
        return drawn if keep is None else F.when(keep(i), c).otherwise(drawn)

    digest = F.concat(F.sha2(seed, 256), F.sha2(F.concat(seed, F.lit("+")), 256))
    return _let(digest, lambda d: F.array_join(F.transform(F.split(text, ""), lambda c, i: one(c, i, d)), ""))


def surrogate(entity: Column, key: str, draw: Callable[[Column], Column]) -> Column:
    """The stand-in of an entity; ``draw`` tells how often that of an identity was drawn anew."""
    return _let(kind(entity), lambda of: _let(identity(entity, of), lambda same: _stand_in(entity, of, same, key, draw)))


def _stand_in(entity: Column, of: Column, same: Column, key: str, draw: Callable[[Column], Column]) -> Column:
    seeded = lambda x: F.concat_ws("|", F.lit(key), of, x, draw(x).cast("string"))
    seed = seeded(same)
    more = lambda x, signs: F.substr(  # lengthens what keeps clashing
        F.translate(F.sha2(F.concat(seeded(x), F.lit("more")), 256), "0123456789abcdef", signs), F.lit(1), (draw(x) / PATIENCE).cast("int")
    )
    letters, digits = "bcdfghjklmnprstv", "0123456789012345"
    host = F.substring_index(entity, "@", -1)
    domain = F.regexp_extract(host, r"^(.*)\.[^.]+$", 1)
    top = F.substring_index(host, ".", -1)
    number = lambda at, least, span: (  # noise for one part of an address
        F.conv(F.substr(F.sha2(seed, 256), F.lit(1 + 6 * at), F.lit(6)), 16, 10).cast("int") % span + least
    ).cast("string")
    word = lambda w: _let(_drawn(w, seeded(F.lower(w)), CLASSES, lambda i: i == F.length(w) - 1), lambda d: F.concat(
        F.substr(d, F.lit(1), F.length(d) - 1), more(F.lower(w), letters), F.right(d, F.lit(1))
    ))
    name = F.transform(  # each word with what follows it
        F.split(F.regexp_replace(entity, f"^{TITLE}", ""), "(?<=[ -])"),
        lambda w: F.concat(word(F.regexp_replace(w, "[ -]$", "")), F.regexp_extract(w, "[ -]$", 0)),
    )
    return (
        F.when(
            of == "email",
            F.concat(
                _drawn(F.substring_index(entity, "@", 1), seed, CLASSES), more(same, letters), F.lit("@"),
                _drawn(domain, F.concat(F.lit(key + "|host|"), F.lower(host)), ASCII), F.lit("."), top,
            ),
        )
        .when(of == "ip", F.concat_ws(".", number(0, 1, 223), number(1, 0, 256), number(2, 0, 256), number(3, 1, 254)))
        .when((of == "secret") & entity.rlike("^[0-9a-f]+$"), _drawn(entity, seed, ("0123456789abcdef",)))
        .when((of == "secret") & entity.rlike("^[0-9A-F]+$"), _drawn(entity, seed, ("0123456789ABCDEF",)))
        .when(of == "phone", F.concat(
            _drawn(entity, seed, ASCII, lambda i: (i < 2) & entity.startswith("+"), number=True), more(same, digits)
        ))
        .when(of == "name", F.concat(F.regexp_extract(entity, f"^{TITLE}", 0), F.array_join(name, "")))
        .when(of.isin("card", "iban", "id_number"), F.concat(_drawn(entity, seed, ASCII, number=True), more(same, digits)))
        .otherwise(_drawn(entity, seed, CLASSES))
    )


def _entities(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"({ENTITY})"), F.lit(0))


def _units(entity: Column) -> Column:
    """What has a stand-in of its own: the words of a name, or else the whole entity."""
    words = F.split(F.regexp_replace(entity, f"^{TITLE}", ""), "[ -]")
    return F.when(entity.rlike(f"^{TITLE}") | entity.rlike(UNTITLED), words).otherwise(F.array(entity))


def _with_found(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with ``_found``, the entities of a text, and ``_gaps``, what stands between them."""
    titled = F.filter("_first", lambda e: e.rlike(f"^{TITLE}") | e.rlike(UNTITLED))
    either = F.concat(F.lit("(?:"), F.array_join("_words", "|"), F.lit(")"))
    untitled = F.concat(F.lit(ENTITY + r"|(?<![\p{L}\p{N}])"), either, F.lit("(?:[ -]"), either, F.lit(r")*(?![\p{L}\p{N}])"))
    return (
        docs.withColumn("_first", F.coalesce(_entities(F.col(text)), F.array().cast("array<string>")))
        .withColumn("_words", F.array_distinct(F.flatten(F.transform(titled, _units))))
        .withColumn("_pattern", F.when(F.size("_words") > 0, untitled))
        .withColumn("_found", F.when(F.col("_pattern").isNull(), F.col("_first")).otherwise(F.regexp_extract_all(text, "_pattern", F.lit(0))))
        .withColumn("_gaps", F.when(F.size("_found") == 0, None).when(F.col("_pattern").isNull(), F.split(text, ENTITY, -1)).otherwise(F.split(text, F.col("_pattern"), -1)))
        .drop("_first", "_words", "_pattern")
    )


def redrawn(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Identities whose first stand-in clashes, each with the draw that settles it.

    A clash is a stand-in that another entity has too, or that is itself an entity
    of the table.  Of entities that clash, the smallest keeps its stand-in.
    """
    found = docs.select(F.explode(_entities(F.col(text))).alias("entity")).distinct()
    found = found.select(F.explode(_units(F.col("entity"))).alias("entity")).distinct().withColumn("of", kind(F.col("entity")))
    found = found.groupBy(identity(F.col("entity"), F.col("of")).alias("same")).agg(F.min("entity").alias("entity"), F.min("of").alias("of"))
    known = stash(docs.sparkSession, found.withColumn("draw", F.lit(0)), "entities")
    settled = known
    while True:
        stand_in = surrogate(F.col("entity"), key, lambda _: F.col("draw"))
        named = settled.withColumn("stand_in", identity(stand_in, F.col("of")))
        owners = named.groupBy("stand_in").agg(F.min("same").alias("owner"))
        taken = known.select(F.col("same").alias("stand_in"), F.lit(True).alias("real"))
        clash = (F.col("same") != F.col("owner")) | F.col("real").isNotNull()
        checked = (
            named.join(owners, "stand_in").join(taken, "stand_in", "left")
            .select("same", "entity", "of", "draw", clash.alias("clash"))
        )
        checked = stash(docs.sparkSession, checked, "stand-ins")
        if checked.where("clash").isEmpty():
            break
        settled = checked.select("same", "entity", "of", (F.col("draw") + F.col("clash").cast("int")).alias("draw"))
    return settled.where("draw > 0").select("same", "draw")


def replace_entities(docs: DataFrame, key: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every entity of ``text`` replaced, and ``n_entities`` and ``entity_kinds``.

    A null text stays null and has no entities.  ``key`` decides the stand-ins: keep it
    secret, and keep it the same where tables must agree.  ``doc_id`` must be unique.
    """
    again = redrawn(docs, key, text)
    found = _with_found(docs, text)
    if again.isEmpty():
        draw = lambda same: F.lit(0)
    else:
        units = docs.select(doc_id, F.explode(F.flatten(F.transform(_entities(F.col(text)), _units))).alias("entity"))
        pairs = units.select(doc_id, identity(F.col("entity"), kind(F.col("entity"))).alias("same")).distinct().join(again, "same")
        draws = pairs.groupBy(doc_id).agg(F.map_from_entries(F.collect_list(F.struct("same", "draw"))).alias("_draws"))
        found = found.join(draws, doc_id, "left")
        draw = lambda same: F.coalesce(F.try_element_at("_draws", same), F.lit(0))
    stand_ins = F.transform("_found", lambda e: surrogate(e, key, draw))
    replaced = F.array_join(F.zip_with("_gaps", stand_ins, lambda g, s: F.concat(g, F.coalesce(s, F.lit("")))), "")
    return (
        found.withColumn(text, F.when(F.size("_found") > 0, replaced).otherwise(F.col(text)))
        .withColumn("n_entities", F.size("_found").cast("long"))
        .withColumn("entity_kinds", F.array_sort(F.array_distinct(F.transform("_found", kind))))
        .drop("_found", "_gaps", "_draws")
    )
