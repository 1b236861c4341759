"""Replaces personal data with keyed surrogates of the same kind and format.

E-mail and IP addresses, phone, card and account numbers, access tokens and
names are found by pattern.  A person named once with a title or a well-known
given name is replaced by every bare name throughout that text.  A keyed hash
turns each entity into a surrogate that keeps its letters' case and script, its
digits' places and, for given names, the gender.  One original has one surrogate
in all documents.  Surrogates that two originals share, or that are themselves
originals, are drawn again until all are distinct.  Everything is a DataFrame
expression.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradpath.llm.documents import read_table, with_others_apart
from gradpath.llm.scratch import stored

# Titles by gender, and given names that tell a person without a title.
_FEMALE, _MALE = r"Mrs|Ms|Miss|Frau|Madame|Mme|Mlle|Señora|Sra|Doña|Госпожа", r"Mr|Herr|Monsieur|Señor|Sr|Don|Господин"
_FEMALE_NAMES = (
    "Anna|Barbara|Catherine|Christine|Claudia|Elena|Elisabeth|Elizabeth|Emily|Emma|Hannah|Jennifer|Jessica|Julia|"
    "Karen|Laura|Linda|Lucía|Margaret|María|Maria|Marie|Mary|Monika|Nancy|Patricia|Sabine|Sarah|Sophie|Susan|Ursula|"
    "Анна|Вера|Елена|Ирина|Мария|Наталья|Ольга|Татьяна")
_MALE_NAMES = (
    "Alexander|Andrew|Antonio|Carlos|Charles|Daniel|David|François|Hans|James|Javier|Jean|John|José|Joseph|Jürgen|"
    "Klaus|Luis|Manuel|Michael|Miguel|Paul|Peter|Philippe|Pierre|Richard|Robert|Stefan|Steven|Thomas|William|Wolfgang|"
    "Александр|Алексей|Андрей|Владимир|Дмитрий|Иван|Михаил|Сергей")
_TITLES = rf"(?:(?:{_FEMALE}|{_MALE}|Dr|Prof)\.? )"
_WORD = r"\p{Lu}[\p{L}'-]+"
_PARTICLES = "van|von|de|del|der|den|di|da|la|le|bin|al"
_FAMILY = rf"(?:(?:{_PARTICLES}) ){{0,2}}{_WORD}"

# Each kind's pattern; the first that matches at a place wins.  A cheap look at the next character comes first.
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}",
    "token": r"(?<![\p{L}\p{N}])(?:[0-9a-f]{32,}|[0-9A-F]{32,}|sk-[A-Za-z0-9]{20,}|gh[opsu]_[A-Za-z0-9]{30,}|AKIA[0-9A-Z]{16})(?![\p{L}\p{N}])",
    "iban": r"(?=[A-Z]{2}[0-9])(?<![\p{L}\p{N}])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "ip": rf"(?=[0-9])(?<![\p{{L}}\p{{N}}.])(?<!(?i:version|release|build) )(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?[\p{{N}}])",
    "ip6": r"(?=[0-9a-fA-F]{1,4}:)(?<![\p{L}\p{N}:])(?=[a-fA-F:]*[0-9])(?:(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}"
           r"|[0-9a-fA-F]{3,4}(?::[0-9a-fA-F]{1,4}){0,5}::(?:[0-9a-fA-F]{1,4}:){0,5}[0-9a-fA-F]{1,4})(?![\p{L}\p{N}:])",
    "phone": r"(?=[+(0-9])(?<![\p{L}\p{N}])(?:\+[0-9]{1,3}[ -]?(?:\([0-9]{1,4}\)[ -]?)?[0-9]{2,4}(?:[ -]?[0-9]{2,4}){1,4}(?![\p{N}])"
             r"|\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?![\p{N}])"
             r"|(?<![.-])[0-9]{3}(?:-[0-9]{3}-|\.[0-9]{3}\.)[0-9]{4}(?![\p{L}\p{N}-]))",
    "ssn": r"(?=[0-9])(?<![\p{L}\p{N}-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\p{N}-])",
    "card": r"(?=[0-9])(?<![\p{L}\p{N}])[0-9](?:[ -]?[0-9]){12,18}(?![\p{L}\p{N}])",
    "name": rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])(?:{_TITLES}{{1,3}}{_WORD}(?: {_FAMILY})?|(?:{_FEMALE_NAMES}|{_MALE_NAMES}) {_FAMILY})",
}
_ANY = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())
_WORD_BORDER = r"(?<=\p{L})(?!\p{L})|(?<!\p{L})(?=\p{L})"

# Syllables of surrogate names and endings of given names, by script.
_SYLLABLES = {
    "latin": ["ba", "del", "fen", "gar", "hol", "kes", "lin", "mar", "nor", "pel", "ros", "san", "tor", "vel", "win", "zan"],
    "cyrillic": ["ба", "вер", "гор", "дан", "зор", "кол", "лес", "мир", "нов", "пол", "рос", "сев", "тар", "фед", "хол", "яр"],
}
_ENDINGS = {
    "latin": {"female": ["a", "ia", "ina", "ella"], "male": ["o", "us", "en", "ard"], "either": ["y", "is", "el", "in"]},
    "cyrillic": {"female": ["а", "ия", "ина", "ела"], "male": ["ан", "ей", "ор", "ислав"], "either": ["я", "ша", "ля", "ня"]},
}
# Letters that stand for those of a script, lower and upper case.
_LETTERS = [
    (r"[a-z]", "abcdefghijklmnop"), (r"[A-Z]", "ABCDEFGHIJKLMNOP"),
    (r"[а-я]", "абвгдежзиклмнопр"), (r"[А-Я]", "АБВГДЕЖЗИКЛМНОПР"),
    (r"[α-ω]", "αβγδεζηθικλμνξοπ"), (r"[Α-Ω]", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠ"),
    (r"\p{Ll}", "àâäçèéêëîïñôöûüœ"), (r"\p{Lu}", "ÀÂÄÇÈÉÊËÎÏÑÔÖÛÜŒ"),
]


def _kind(found: Column) -> Column:
    kind = F.lit("name")
    for name, pattern in reversed(list(PATTERNS.items())[:-1]):
        kind = F.when(found.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def _canonical(kind: Column, found: Column) -> Column:
    """What mentions of one entity have in common."""
    digits = F.regexp_replace(found, r"[^0-9]", "")
    return (
        F.when(kind.isin("phone", "ssn", "card"), digits)
        .when(kind == "iban", F.replace(found, F.lit(" "), F.lit("")))
        .when(kind == "ip", found)
        .otherwise(F.lower(found))
    )


def _check_digit_fits(digits: Column) -> Column:
    """Whether the last digit is the one that card numbers have there (Luhn's sum)."""

    def share(c: Column, i: Column) -> Column:
        digit = F.instr(F.lit("123456789"), c)
        return F.when(i % 2 == 0, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    places = F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), 0)
    return F.aggregate(F.transform(places, share), F.lit(0), lambda total, x: total + x) % 10 == 0


def _name_words(found: Column) -> Column:
    """(found, form) of every word of a person's name: ``family``, or the gender of a given name."""
    name = F.regexp_replace(found, f"^{_TITLES}+", "")
    first = F.substring_index(name, " ", 1)
    gender = (
        F.when(found.rlike(rf"^{_TITLES}*(?:{_FEMALE})\.? ") | first.rlike(f"^(?:{_FEMALE_NAMES})$"), "female")
        .when(found.rlike(rf"^{_TITLES}*(?:{_MALE})\.? ") | first.rlike(f"^(?:{_MALE_NAMES})$"), "male").otherwise("either"))

    def words(part: Column, form: Column) -> Column:
        # Texts also write names in capitals.
        own = F.regexp_extract_all(part, F.lit(r"\p{Lu}\p{L}+"), 0)
        return F.transform(F.array_union(own, F.transform(own, F.upper)), lambda w: F.struct(w.alias("found"), form.alias("form")))

    rest = F.substring(name, F.length(first) + 1, F.length(name))
    alone = F.when(rest == "", "family").otherwise(gender)
    return F.concat(words(first, alone), words(rest, F.lit("family")))


def _draw(stream: Column, at: Column, choices: list[str]) -> Column:
    """One of 16 choices (or of 8, each twice) by a hex digit of the stream."""
    digit = F.conv(F.substring(stream, at, F.lit(1)), 16, 10).cast("int")
    return F.element_at(F.array(*map(F.lit, choices)), digit % len(choices) + 1)


def _same_format(text: Column, stream: Column, hex_only: bool | Column = False, separated: bool | Column = False) -> Column:
    """Letters for letters of their case and script, digits for digits, the rest as it is.

    Where ``separated``, separators don't shift the digits, so that every way to write a number gets the same ones.
    """
    before = lambda i: F.length(F.regexp_replace(F.substring(text, F.lit(1), i), r"[^\p{L}\p{N}]", ""))

    def character(c: Column, i: Column) -> Column:
        at = (i if separated is False else F.when(separated, before(i)).otherwise(i)) % 128 + 1
        drawn = c
        for pattern, letters in reversed(_LETTERS):
            drawn = F.when(c.rlike(f"^{pattern}$"), _draw(stream, at, list(letters))).otherwise(drawn)
        if hex_only is not False:
            for pattern, letters in ((r"[a-f]", "abcdef"), (r"[A-F]", "ABCDEF")):
                drawn = F.when(hex_only & c.rlike(f"^{pattern}$"), _draw(stream, at, list(letters))).otherwise(drawn)
        return F.when(c.rlike("^[0-9]$"), _draw(stream, at, list("0123456789"))).otherwise(drawn)

    return F.array_join(F.transform(F.split(text, ""), character), "")


def _name(canonical: Column, form: Column, stream: Column, attempt: Column) -> Column:
    """A made-up name of the same script and form; later attempts are a syllable longer."""

    def named(script: str) -> Column:
        size = F.when(form == "family", 4).otherwise(2) + attempt
        start = F.array_join(F.transform(F.sequence(F.lit(1), size), lambda k: _draw(stream, k % 120 + 2, _SYLLABLES[script])), "")
        end = F.lit("")
        for gender, endings in _ENDINGS[script].items():
            end = F.when(form == gender, _draw(stream, F.lit(1), endings)).otherwise(end)
        return F.concat(start, end)

    return F.initcap(
        F.when(canonical.rlike(r"^\p{IsLatin}+$"), named("latin")).when(canonical.rlike(r"^\p{IsCyrillic}+$"), named("cyrillic"))
        .otherwise(_same_format(canonical, stream)))


def _with_stream(entities: DataFrame, key: Column) -> DataFrame:
    """``entities`` with the column ``stream``: hex digits that decide everything about a surrogate."""
    seed = F.concat_ws("|", key, "kind", "canonical", "attempt")
    return entities.withColumn("stream", F.concat(F.sha2(seed, 256), F.sha2(F.concat(seed, F.lit("|")), 256)))


def _surrogate(found: Column) -> Column:
    """What replaces ``found``, a way to write the entity of the row."""
    kind, stream = F.col("kind"), F.col("stream")
    octet = lambda k: (F.conv(F.substring(stream, 2 * k + 1, 2), 16, 10).cast("int") % 254 + 1).cast("string")
    user = F.substring_index(found, "@", 1)
    host = F.concat(_same_format(F.lit("mail00"), F.reverse(stream)), F.lit(".example."),
                    _draw(F.reverse(stream), F.lit(9), ["com", "net", "org", "com"]))
    name = _name(F.col("canonical"), F.col("form"), stream, F.col("attempt"))
    return (
        F.when(kind == "email", F.concat(_same_format(user, stream), F.lit("@"), host))
        .when(kind == "ip", F.concat_ws(".", *map(octet, range(4))))
        .when(kind == "name", F.when(found == F.upper(found), F.upper(name)).otherwise(name))
        .otherwise(_same_format(found, stream, kind.isin("token", "ip6"), kind.isin("phone", "ssn", "card", "iban")))
    )


def _distinct_draws(entities: DataFrame, key: Column) -> DataFrame:
    """``entities`` (kind, canonical, form) with an ``attempt``, so that no two share a surrogate and none has an original for one."""
    tasks = int(entities.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    drawn = entities.withColumn("attempt", F.lit(0))
    while True:
        # The rows are small, but drawing costs time: a fixed number of tasks shares it.  The key differs from
        # that of the grouping before it, as Spark would otherwise reuse that one and merge its small partitions.
        drawn = stored(_with_stream(drawn.repartition(tasks, "canonical"), key).withColumn(
            "taken", _canonical(F.col("kind"), _surrogate(F.col("canonical")))).drop("stream"))
        first = drawn.groupBy("kind", "taken").agg(F.min("canonical").alias("owner"))
        originals = drawn.select("kind", F.col("canonical").alias("taken"), F.lit(True).alias("real"))
        judged = (
            drawn.join(first, ["kind", "taken"]).join(originals, ["kind", "taken"], "left")
            .withColumn("again", (F.col("canonical") != F.col("owner")) | F.col("real").isNotNull())
        )
        if judged.where("again").isEmpty():
            return drawn.drop("taken")
        drawn = judged.select("kind", "canonical", "form", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with surrogates in ``text``, plus ``n_entities``, the number of replaced mentions.

    ``key`` is secret: it fixes the surrogates, and without it they can't be
    matched with their originals.  A null text stays null and has no entities.
    Repeated rows change alike.  A capitalised word that is also the name of a
    person in the same text changes with it.  Long numbers count as cards only if
    their check digit fits.  Other columns are kept, except that the new one
    replaces a column of its name.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    return with_others_apart(documents, ("text",), lambda rows: _replaced(rows, key), ("n_entities",))


def _mentions(rows: DataFrame, found: Column) -> DataFrame:
    """(_mark, _length, kind, canonical, found, form): what to replace in each text, names word by word."""
    kind = F.col("kind")
    single = F.array(F.struct(F.col("mention").alias("found"), F.lit(None).cast("string").alias("form")))
    return (
        rows.select(F.xxhash64("text").alias("_mark"), F.length("text").alias("_length"),
                    F.explode(F.array_distinct(found)).alias("mention"))
        .withColumn("kind", _kind(F.col("mention")))
        .where((kind != "card") | _check_digit_fits(_canonical(F.lit("card"), F.col("mention"))))
        .select("_mark", "_length", "kind", F.inline(F.when(kind == "name", _name_words(F.col("mention"))).otherwise(single)))
        .withColumn("canonical", _canonical(kind, F.col("found"))).distinct()
    )


def _replaced(documents: DataFrame, key: str) -> DataFrame:
    secret, names = F.lit(key), documents.columns
    rows = documents.withColumn("text", F.col("text").cast("string"))
    found = F.regexp_extract_all("text", F.lit(_ANY), 0)
    mentions = stored(_mentions(rows, found))
    # A name has the form that it has most often.
    draws = _distinct_draws(mentions.groupBy("kind", "canonical").agg(F.mode("form", True).alias("form")), secret)
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    forms = mentions.select("kind", "canonical", "found").distinct().join(draws, ["kind", "canonical"])
    written = stored(_with_stream(forms.repartition(tasks, "found"), secret).select(
        "kind", "found", _surrogate(F.col("found")).alias("surrogate")))
    surrogates = (
        mentions.select("_mark", "_length", "kind", "found").distinct().join(written, ["kind", "found"])
        .groupBy("_mark", "_length").agg(
            F.map_from_entries(F.collect_set(F.struct("found", "surrogate"))).alias("_surrogates"),
            F.bool_or(F.col("kind") == "name").alias("_named"))
    )
    # Rows without a match have no personal data, so the patterns search every text only once.
    new = lambda piece: F.try_element_at("_surrogates", piece)
    pieces = F.flatten(F.zip_with(
        F.split("text", _ANY), F.concat(found, F.array(F.lit(""))), lambda gap, mention: F.array(gap, mention)))
    words = F.flatten(F.transform(pieces, lambda piece: F.when(
        new(piece).isNull() & F.col("_named"), F.split(piece, _WORD_BORDER)).otherwise(F.array(piece))))
    # One letter for each piece: words of a name in a row are one mention.
    letters = F.array_join(F.transform("_pieces", lambda piece: (
        F.when(new(piece).isNull(), F.when(piece.isin(" ", "-", *_PARTICLES.split("|")), "s").when(piece == "", "").otherwise("o"))
        .when(piece.rlike(r"^\p{L}+$"), "n").otherwise("e"))), "")
    return (
        rows.withColumn("_mark", F.xxhash64("text")).withColumn("_length", F.length("text"))
        .join(surrogates, ["_mark", "_length"], "left")
        .withColumn("_pieces", F.when(F.col("_surrogates").isNotNull(), words))
        .withColumn("n_entities", F.coalesce(F.regexp_count(letters, F.lit("e|n(?:s+n)*")), F.lit(0)))
        .withColumn("text", F.coalesce(
            F.array_join(F.transform("_pieces", lambda piece: F.coalesce(new(piece), piece)), ""), F.col("text")))
        .select(*names, "n_entities")
    )


def documents_with_surrogates(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Every document's text with surrogates for personal data.

    Without a ``key`` the session's setting ``spark.gradpath.surrogateKey`` counts;
    where that is unset too, a random key serves this run alone.
    """
    key = key or spark.conf.get("spark.gradpath.surrogateKey", None) or token_hex(32)
    return replace_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"), key)
