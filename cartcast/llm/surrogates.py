"""Replace personal data in texts with made-up values of the same kind.

Every entity gets one surrogate, derived from a secret key, wherever and
however it is written, and no two entities share one.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.bottom_k import let
from cartcast.session import discard, materialize

#: Given names by script and gender. A name is replaced by one of its own row.
GIVEN_NAMES = {
    "latin-f": ["Alice", "Anna", "Carmen", "Charlotte", "Elena", "Emma", "Ingrid", "Julia", "Laura", "Maria", "Sarah", "Sophie"],
    "latin-m": ["Carlos", "Daniel", "David", "Erik", "Hans", "James", "John", "Michael", "Paul", "Pierre", "Robert", "Thomas"],
    "cyrillic-f": ["Анна", "Елена", "Ирина", "Мария", "Наталья", "Ольга", "Светлана", "Татьяна"],
    "cyrillic-m": ["Алексей", "Андрей", "Борис", "Виктор", "Дмитрий", "Иван", "Михаил", "Сергей"],
}
#: Syllables of made-up family names, by script.
SYLLABLES = {
    "latin": ["bar", "den", "fal", "gor", "hal", "kem", "lin", "mor", "nes", "pol", "rud", "sal", "tor", "vel", "wen", "zim"],
    "cyrillic": ["бар", "вел", "гор", "дан", "зим", "кол", "лин", "мор", "нес", "пол", "руд", "сал", "тор", "фед", "хол", "шел"],
}
_GIVEN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
#: More given names, found where a family name follows, and by themselves once a text has named the person in full.
OTHER_GIVEN = {
    "latin-f": """
Agnès Alexandra Amanda Amélie Ana Andrea Angela Anne Annette Barbara Beatriz Birgit Brigitte Camille Carla Caroline Catherine Cécile
Chloé Christina Christine Claire Clara Claudia Cristina Deborah Dorothy Elizabeth Emily Eva Françoise Gabriele Gisela Hannah Heike Helen
Helga Hélène Inés Irene Isabel Isabelle Jennifer Jessica Julie Karen Karin Katharina Kathrin Léa Lena Linda Lisa Louise Lucía Manon
Manuela Margaret Marie Marina Marion Marta Martina Mary Mercedes Michelle Monika Monique Nancy Nathalie Nicole Nina Olivia Patricia
Paula Petra Pilar Raquel Rebecca Renate Rosa Ruth Sabine Sandra Sara Silvia Sofía Stephanie Susan Susanne Sylvie Teresa Ursula Valérie
Véronique""".split(),
    "latin-m": """
Adam Adrian Alain Alan Alejandro Alexander Alexandre Alfred Álvaro Andreas Andrés Andrew Anthony Antoine Antonio Arthur Benjamin Bernard
Bernd Brian Charles Christian Christoph Christopher Claus Denis Diego Dieter Dominique Donald Edward Eduardo Enrique Éric Eric Fabian
Felix Fernando Florian Francisco François Frank Franz Frédéric Friedrich Gabriel George Gérard Guillaume Günter Guy Heinz Helmut Henri
Henry Horst Hugo Ignacio Jacques Jan Javier Jean Joachim Johann Johannes Jonas Jorge José Joseph Joshua Juan Julien Jürgen Karl Kevin
Klaus Kurt Lars Laurent Louis Lucas Luis Lukas Manfred Manuel Marc Mario Markus Martin Mathieu Matthew Matthias Max Michel Miguel Nicolas
Olivier Pablo Pascal Patrick Pedro Peter Philippe Rafael Rainer Ralf Raúl Ricardo Richard Roberto Samuel Sébastien Sergio Simon Stefan
Steffen Stéphane Stephen Steven Théo Thierry Timothy Tobias Uwe Vincent Walter Werner William Wolfgang Yves""".split(),
}
#: All given names that have a gender, by script and gender.
ALL_GIVEN = {row: names + OTHER_GIVEN.get(row, []) for row, names in GIVEN_NAMES.items()}
#: What makes a given name a part of a place's name.
_NOT_IN_PLACE = r"(?<!(?:San|Santa|Saint|Sankt|St\.|Port|Fort|Lake|Mount) )"
_NO_PLACE_AFTER = (r"(?! (?:City|County|Bay|Beach|Island|Islands|River|Lake|Street|Avenue|Road|Airport|University|Square|Park)(?!\p{L})"
                   r"|, (?:(?:North|South|West|New) \p{Lu}|[A-Z]{2}(?!\p{L})))")
NAME = rf"(?=[A-ZА-Я])(?<!\p{{L}}){_NOT_IN_PLACE}(?:{_GIVEN})(?!\p{{L}}){_NO_PLACE_AFTER}"
_WORD = r"\p{Lu}[\p{L}'’]*\p{L}(?:-\p{Lu}\p{L}+)*+"
#: What a person's name follows: a title, the label of a field, or the close of a letter.
_TITLE = r"(?:Mr|Mrs|Ms|Dr|Prof|Mme|Mlle|Sr|Sra|Srta)\.? |(?:Miss|Monsieur|Madame|Mademoiselle|Herr|Herrn|Frau|Señor|Señora|Don|Doña) |M\. "
_FIELD = r"(?i:name|nom|prénom|nombre|apellidos?|author|auteur|autor|autorin|contact|contacto|kontakt): ?"
_CLOSE = (r"(?i:regards|sincerely|yours|cordialement|bien à vous|salutations|grüßen|grüße|gruß|saludos|atentamente|un saludo)[,.]?\s{0,2}\n"
          r"|(?i:best|cheers),\n{1,2}")
#: One character is looked at first, as the long way back is slow.
_BEFORE = (rf"(?:(?<= )(?<=(?<!\p{{L}})(?:{_TITLE}))|(?<=:|: )(?<=(?<!\p{{L}})(?:{_FIELD}))"
           rf"|(?<=\n)(?<=(?<!\p{{L}})(?:{_CLOSE})))")
_OTHER_NAME = (rf"(?=\p{{Lu}})(?<![\p{{L}}-]){_NOT_IN_PLACE}(?:{'|'.join(name for names in OTHER_GIVEN.values() for name in names)})"
               rf"(?:-\p{{Lu}}\p{{L}}+)?(?!\p{{L}}){_NO_PLACE_AFTER} {_WORD}")
_NAME_IN_CONTEXT = rf"(?=\p{{Lu}}){_BEFORE}(?!(?:{_TITLE})){_WORD}(?: {_WORD}){{0,3}}"
#: Keys known by how they start, and values of fields for secrets.
_KEY_START = r"sk-|[sr]k_(?:live|test)_|gh[pousr]_|github_pat_|glpat-|AKIA|ASIA|AIza|xox[abeprs]-|hf_|npm_|eyJ"
_KEY = (rf"(?<![\w-])(?:{_KEY_START})[\w-]{{16,}}+(?:\.[\w-]++)*+"
        r"|(?<=[:=\s\"'])(?=[^\s\"',;\d]*+\d)(?=[^\s\"',;]*[A-Za-z])"
        r"(?<=(?i:key|token|secret|password|passwd|pwd)[\"']?\s{0,2}[:=]\s{0,2}[\"']?)[^\s\"',;]{8,}+")
_HEX4 = r"[0-9A-Fa-f]{1,4}"
_GROUPS = rf"(?:{_HEX4}(?::{_HEX4}){{0,6}})?"
#: Kinds of entities and how they are written. A capitalised word after a given name is a family name.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[\w-]++(?:\.[\w-]++)+(?<![.-])",
    "secret": r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{40}(?![0-9A-Fa-f])",
    "key": _KEY,
    "address6": rf"(?<![\w:.])(?:(?:{_HEX4}:){{7}}{_HEX4}|(?=[0-9A-Fa-f:]*\d){_GROUPS}::{_GROUPS})(?![\w:])",
    "card": r"(?<!\d)\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}(?!\d)",
    "phone": r"(?<![\d.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?![\d.]*\d)",
    "phone abroad": r"(?<![\w.+])(?:\+|00(?=[1-9]))\d(?:[ ./-]?\(?\d\)?){6,13}+(?!\d)",
    "phone in pairs": r"(?<![\d.])0[1-9](?<between>[ .-])\d\d(?:\k<between>\d\d){3}(?![\d.]*\d)",
    "other card": r"(?<![\d+])\d(?:[ -]?\d){12,18}+(?!\d)",
    "address": r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\d.]*\d)",
    "name in context": _NAME_IN_CONTEXT,
    "name": NAME + r"(?: \p{Lu}\p{L}+)?",
    "other name": _OTHER_NAME,
}
#: Within a word only numbers and secrets can start, so most characters are passed over at once.
ENTITY = r"(?:(?<![a-z])|(?=[\d(+]|[0-9A-Fa-f]{40}))(?:" + "|".join(f"(?:{pattern})" for pattern in PATTERNS.values()) + ")"
#: Entities, and all capitalised words, which may be a part of a person's name.
ENTITY_OR_WORD = ENTITY + r"|(?<![\p{L}\d])\p{Lu}[\p{L}'’]*+(?!\d)"
#: Country codes of one and two digits; all others have three.
_COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_LETTERS, _DIGITS, _HEX = "abcdefghijklmnopqrstuvwxyz", "0123456789", "0123456789abcdef"


def _digits(mention: Column) -> Column:
    return F.regexp_replace(mention, r"\D", "")


def _kind(mention: Column) -> Column:
    """The kind of a mention found by ``ENTITY``; given names carry their row's name.

    Null for long numbers whose check digit shows that they are no cards.
    """
    given = F.lit(None)
    for row, names in ALL_GIVEN.items():
        given = F.when(mention.isin(names), f"given-{row}").otherwise(given)
    return (F.when(mention.rlike(f"^(?:{PATTERNS['email']})$"), "email").when(mention.rlike("^[0-9A-Fa-f]{40}$"), "secret")
            .when(mention.rlike(r"^\d+\.\d+\.\d+\.\d+$"), "address")
            .when(mention.rlike(r"^[0-9A-Fa-f:]*:[0-9A-Fa-f:]*$"), "address6")
            .when(mention.rlike(r"^(\d[ -]?){16}$"), "card")
            .when(mention.rlike(r"^(\d[ -]?){13,19}$") & ~mention.startswith("00"), F.when(F.call_function("luhn_check", _digits(mention)), "card"))
            .when(mention.rlike(r"^[\d ()+./-]+$"), "phone").when(mention.rlike(rf"\d|^(?:{_KEY_START})"), "key")
            .otherwise(F.coalesce(given, F.when(mention.rlike(r"\p{IsCyrillic}"), "family-cyrillic").otherwise("family-latin"))))


def _parts(mention: Column) -> Column:
    """A full name's given and family names, which are entities of their own, and what stands between them."""
    return F.when(mention.rlike(r"^\p{Lu}[\p{L}'’]*(?:[ -]\p{Lu}[\p{L}'’]*)+$"), F.split(mention, "(?<=[ -])|(?=[ -])")).otherwise(F.array(mention))


def _canonical(kind: Column, mention: Column) -> Column:
    """One spelling for all ways of writing an entity."""
    digits = _digits(mention)
    abroad = F.regexp_replace(F.regexp_replace(digits, "^00", ""), _COUNTRY, "")
    national = F.when(mention.rlike(r"^(\+|00)"), abroad).otherwise(F.right(digits, F.lit(10)))
    halves = [F.array_remove(F.split(F.substring_index(F.lower(mention), "::", side), ":"), "") for side in (1, -1)]
    zeros = F.array_repeat(F.lit("0"), F.lit(8) - F.size(halves[0]) - F.size(halves[1]))
    groups = F.when(mention.contains("::"), F.concat(halves[0], zeros, halves[1])).otherwise(halves[0])
    return (F.when(kind == "phone", F.regexp_replace(national, "^0+(?=.)", "")).when(kind == "card", digits)
            .when(kind == "address6", F.array_join(F.transform(groups, lambda x: F.regexp_replace(x, "^0+(?=.)", "")), ":"))
            .when(kind == "key", mention).otherwise(F.lower(mention)))


def _number(key: str, *parts: Column) -> Column:
    """A non-negative number that only holders of the key can compute."""
    return F.conv(F.substring(F.sha2(F.concat_ws("\x1f", F.lit(key), *(p.cast("string") for p in parts)), 256), 1, 15), 16, 10).cast("bigint")


def _pick(values: str | list[str], number: Column) -> Column:
    return F.get(F.lit(list(values)), F.pmod(number, F.lit(len(values))).cast("int"))


def _next_names(key: str, row: str) -> list[str]:
    """For each given name of a row the one that replaces it.

    Names stand in a circle whose order only holders of the key know, and each
    gives way to the next, so no two get the same and none keeps its own.
    """
    names = [name.lower() for name in ALL_GIVEN[row]]
    circle = sorted(names, key=lambda name: hashlib.sha256("\x1f".join([key, row, name]).encode()).digest())
    return [circle[(circle.index(name) + 1) % len(circle)] for name in names]


def _surrogate(key: str, kind: Column, entity: Column, attempt: Column) -> Column:
    """A made-up canonical value; another attempt gives another one."""
    def spelled(text: Column, letters: str) -> Column:
        # Each letter and digit is replaced by one of its kind; the rest stays.
        return F.array_join(F.transform(F.split(text, ""), lambda c, k: let(
            _number(key, kind, entity, attempt, k), lambda n: F.when(c.rlike("[0-9]"), _pick(_HEX if letters == _HEX else _DIGITS, n))
            .when(c.rlike(r"\p{Lu}"), F.upper(_pick(letters, n))).when(c.rlike(r"\p{L}"), _pick(letters, n)).otherwise(c))), "")

    # A domain may have more short addresses than there are letters, so local parts grow.
    local = F.concat(F.substring_index(entity, "@", 1), F.repeat(F.lit("a"), F.floor(attempt / 4).cast("int")))
    out = F.when(kind == "email", F.concat(spelled(local, _LETTERS), F.lit("@"), F.substring_index(entity, "@", -1)))
    start = F.regexp_extract(entity, f"^(?:{_KEY_START})", 0)
    out = out.when(kind == "key", F.concat(start, spelled(F.substr(entity, F.length(start) + 1), _LETTERS)))
    out = out.when(kind.isin("secret", "address6"), spelled(entity, _HEX)).when(kind.isin("card", "phone"), spelled(entity, _DIGITS))
    out = out.when(kind == "address", F.array_join(F.transform(
        F.sequence(F.lit(0), F.lit(3)), lambda k: (F.pmod(_number(key, entity, attempt, k), F.lit(254)) + 1).cast("string")), "."))
    for row, names in ALL_GIVEN.items():
        at = F.array_position(F.lit([name.lower() for name in names]), entity)
        out = out.when(kind == f"given-{row}", F.get(F.lit(_next_names(key, row)), (at - 1).cast("int")))
    for script, syllables in SYLLABLES.items():
        length = F.lit(3) + F.floor(attempt / 4).cast("int")
        out = out.when(kind == f"family-{script}", F.array_join(F.transform(
            F.sequence(F.lit(1), length), lambda k: _pick(syllables, _number(key, entity, attempt, k))), ""))
    return out


def entity_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """One surrogate for each distinct ``kind, entity``, none used twice.

    A surrogate that another entity already has, or that is itself an entity
    of the texts (given names excepted, which trade places), is drawn again.
    """
    draw = lambda table: table.withColumn("surrogate", _surrogate(key, F.col("kind"), F.col("entity"), F.col("attempt")))
    table = materialize(draw(entities.select("kind", "entity").distinct().withColumn("attempt", F.lit(0))), "surrogates")
    while True:
        # The holder with the fewest attempts left behind keeps a shared surrogate.
        holder = table.groupBy("kind", "surrogate").agg(
            F.count("*").alias("holders"), F.min(F.struct(-F.col("attempt"), "entity"))["entity"].alias("holder"))
        real = table.select("kind", F.col("entity").alias("surrogate"), F.lit(True).alias("real")).where("kind NOT LIKE 'given%'")
        taken = holder.join(real, ["kind", "surrogate"], "left").where("holders > 1 OR real")
        clash = table.join(taken, ["kind", "surrogate"]).where("real OR entity != holder").select("kind", "entity", F.lit(1).alias("again"))
        clash = materialize(clash, "clashes")
        if clash.isEmpty():
            discard(clash)
            return table.select("kind", "entity", "surrogate")
        after = materialize(draw(table.join(clash, ["kind", "entity"], "left").select(
            "kind", "entity", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt"))), "surrogates")
        discard(table, clash)
        table = after


def _written_like(kind: Column, mention: Column, surrogate: Column) -> Column:
    """The surrogate in the format and case of the mention."""
    digits = F.length(_digits(mention))
    # Digits are poured in from the right; a country code before them stays.
    poured = F.aggregate(
        F.split(mention, ""), F.struct(F.lit("").alias("text"), (F.length(surrogate) - digits).alias("at")),
        lambda done, c: F.when(c.rlike("[0-9]"), F.struct(
            F.concat(done["text"], F.when(done["at"] < 0, c).otherwise(F.substr(surrogate, done["at"] + 1, F.lit(1)))).alias("text"),
            (done["at"] + 1).alias("at"))).otherwise(F.struct(F.concat(done["text"], c).alias("text"), done["at"].alias("at"))),
        lambda done: done["text"])
    return (F.when(kind.isin("card", "phone"), poured).when(kind == "key", surrogate).when(mention == F.lower(mention), surrogate)
            .when(mention == F.upper(mention), F.upper(surrogate))
            .when(kind.like("given%") | kind.like("family%"), F.initcap(surrogate)).otherwise(surrogate))


def replace_entities(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return every row's id, its ``text`` without personal data, and ``n_replaced``.

    Found are e-mail addresses, phone numbers (with a country code, of ten
    digits or in pairs), card numbers of 16 digits or with a valid check digit,
    network addresses, 40-digit hexadecimal secrets, keys with a known start,
    values of fields for secrets, and people: the given names of ``GIVEN_NAMES``
    with the family names that follow them, those of ``OTHER_GIVEN`` before a
    family name, and any name after a title, a field's label or the close of a
    letter. Each part of a person's name is then replaced throughout that text,
    unless the text also has it as a word in lower case. A surrogate has the
    kind of its entity, a name's also its script and, for the given names
    above, its gender, and takes each mention's format and case. Mail domains,
    country codes and names of places stay.

    Texts without personal data, empty ones and nulls come back unchanged.
    Null and repeated ids are ordinary rows. Other columns are not read. The
    same key gives the same surrogates for the same texts; an empty one is
    refused, as anyone could then tell who is who.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    rows = materialize(docs.select(
        F.monotonically_increasing_id().alias("key"), F.col(id_col).alias("id"), F.col(text_col).alias("text"),
        F.array_distinct(F.regexp_extract_all(text_col, F.lit(ENTITY), F.lit(0))).alias("found")), "searched")
    private = rows.where(F.size("found") > 0)
    mentions = private.select("key", F.explode(F.array_distinct(F.flatten(F.transform("found", _parts)))).alias("mention"))
    mentions = mentions.withColumn("kind", _kind(F.col("mention"))).where("kind IS NOT NULL AND mention NOT IN (' ', '-')")
    mentions = materialize(mentions.withColumn("entity", _canonical(F.col("kind"), F.col("mention"))), "mentions")
    surrogates = entity_surrogates(mentions, key)
    written = mentions.join(surrogates, ["kind", "entity"]).select(
        "key", "mention", _written_like(F.col("kind"), F.col("mention"), F.col("surrogate")).alias("new"))
    by_row = written.groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("mention", "new"))).alias("new"))
    joined = private.join(by_row, "key", "left").select(
        "id", "text", "new", "found", F.regexp_extract_all("text", F.lit(ENTITY_OR_WORD), F.lit(0)).alias("mentions"),
        F.array_distinct(F.regexp_extract_all("text", F.lit(r"(?<!\p{L})\p{Ll}++"), F.lit(0))).alias("words"))

    def replaced(mention: Column) -> Column:
        """The mention with surrogates, null if it stays."""
        parts = _parts(mention)
        known = F.exists(parts, lambda part: F.try_element_at("new", part).isNotNull())
        is_word = ~F.array_contains("found", mention) & F.array_contains("words", F.lower(mention))
        return F.when(known & ~is_word, F.array_join(F.transform(parts, lambda part: F.coalesce(F.try_element_at("new", part), part)), ""))

    changed = joined.select("id", "text", "mentions", F.transform("mentions", replaced).alias("news")).select("id", F.array_join(F.zip_with(
        F.split("text", ENTITY_OR_WORD, -1), F.arrays_zip("mentions", "news"), lambda piece, mention: F.concat(
            piece, F.coalesce(mention["news"], mention["mentions"], F.lit("")))), "").alias("text"),
        F.size(F.filter("news", lambda new: new.isNotNull())).alias("n_replaced"))
    same = rows.where("found IS NULL OR size(found) = 0").select("id", "text", F.lit(0).alias("n_replaced"))
    return changed.unionByName(same).withColumnRenamed("id", id_col)
