"""Replace personal data in texts by surrogates of the same kind and format."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resultflow.llm.frames import stored

# Names offered as surrogates, by script and role: given names by the gender that a title implies (x: it implies none), and surnames.
NAMES = {
    "latin_f": ["Anna", "Clara", "Elena", "Emma", "Eva", "Ida", "Julia", "Laura", "Lena", "Maria", "Nora", "Paula", "Rosa", "Sara", "Sofia", "Vera"],
    "latin_m": ["Adam", "Bruno", "David", "Emil", "Felix", "Hugo", "Jonas", "Karl", "Leo", "Lukas", "Marco", "Max", "Oscar", "Paul", "Simon", "Tom"],
    "latin_x": ["Alex", "Charlie", "Jona", "Kim", "Luca", "Noa", "Robin", "Sam"],
    "latin_s": ["Adler", "Berg", "Conti", "Duval", "Ebner", "Falk", "Garner", "Hansen", "Jansen", "Lindner", "Moreno", "Norton", "Parker", "Ritter", "Silva", "Weber"],
    "cyrillic_f": ["Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "София"],
    "cyrillic_m": ["Антон", "Борис", "Иван", "Лев", "Марк", "Олег", "Павел", "Юрий"],
    "cyrillic_x": ["Саша", "Женя", "Валя", "Слава"],
    "cyrillic_s": ["Белов", "Волков", "Зайцев", "Козлов", "Лебедев", "Морозов", "Орлов", "Соколов"],
    "cyrillic_sf": ["Белова", "Волкова", "Зайцева", "Козлова", "Лебедева", "Морозова", "Орлова", "Соколова"],
}
# Made-up names, for when the lists above are used up: syllables and an ending that fits the role.
SYLLABLES = {"latin": ["ba", "de", "fi", "go", "ka", "le", "mi", "no", "pa", "ra", "se", "ti", "vo", "za", "lu", "ne"],
             "cyrillic": ["ба", "де", "фи", "го", "ка", "ле", "ми", "но", "па", "ра", "се", "ти", "во", "за", "лу", "не"]}
ENDINGS = {"latin_f": "na", "latin_m": "n", "latin_x": "", "latin_s": "ner",
           "cyrillic_f": "на", "cyrillic_m": "н", "cyrillic_x": "", "cyrillic_s": "нов", "cyrillic_sf": "нова"}
INITIALS = {"latin": "ABCDEFGHIJKLMNOPRSTUVW", "cyrillic": "АБВГДЕЖЗИКЛМНОПРСТУФХЭ"}

FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Lady", "Госпожа"]
MALE_TITLES = ["Mr", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "Sir", "Господин"]
OTHER_TITLES = ["Mx", "Dr", "Doctor", "Prof", "Professor", "Доктор", "Профессор"]
TITLES = FEMALE_TITLES + MALE_TITLES + OTHER_TITLES
# Words that follow a title without being a name.
OFFICES = ["President", "Speaker", "Chairman", "Chairwoman", "Chair", "Minister", "Secretary", "Justice", "Ambassador"]

# What counts as personal data.  Each pattern starts at the edge of a word and hardly backs up, so plain prose is passed quickly.
EDGE, END = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
TITLE = r"(?:(?:" + "|".join(TITLES) + r")\.? )++"
NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{L}++"
PART = rf"(?:{NAME}|\p{{Lu}}\.)"
PARTICLE = r"(?:(?:von|van|vom|zu|de|del|der|den|di|da|du|la|le) )*+"
OCTET = "(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
GROUP = "[0-9A-Fa-f]{1,4}"
TOKEN = r"(?:A[KS]IA(?=[0-9A-Z]{16})|gh[opsru]_(?=\w{30})|sk-(?=[\w-]{20})|xox[a-z]-(?=[\w-]{10})|eyJ(?=[\w-]+\.[\w-]+\.))"
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "ip": rf"(?<![\p{{L}}\p{{N}}.]){OCTET}(?:\.{OCTET}){{3}}(?![\p{{L}}\p{{N}}]|\.[0-9])",
    "ip6": rf"(?<![\p{{L}}\p{{N}}:])(?=[A-Fa-f:]*+[0-9])(?:(?:{GROUP}:){{7}}{GROUP}|(?:{GROUP}:){{1,6}}(?::{GROUP}){{1,6}})(?![\p{{L}}\p{{N}}:])",
    "secret": EDGE + r"(?:[0-9A-Fa-f]{32,}+|" + TOKEN + r"[\w.-]*+(?<![.-]))" + END,
    "iban": EDGE + r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?" + END,
    "phone": r"(?:\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,5}\)[ .-]?)?[0-9]{2,}(?:[ .-]?[0-9]{2,}){1,5}|\([0-9]{3}\) ?[0-9]{3}-[0-9]{4})" + END,
    "national": EDGE + r"0[1-9](?:(?:[ .-][0-9]{2}){4}|[0-9]{1,3}[ /-][0-9]{5,8}|[0-9]{1,3} [0-9]{3,4} [0-9]{3,4})" + END,
    "card": EDGE + r"[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}" + END,
    "amex": EDGE + r"3[47][0-9]{2}[ -][0-9]{6}[ -][0-9]{5}" + END,
    "local": EDGE + r"[0-9]{3}[.-][0-9]{2,3}[.-][0-9]{4}" + END,
    "name": EDGE + TITLE + f"(?!(?:{'|'.join(OFFICES)}){END}){PARTICLE}{PART}(?:[ -]{PARTICLE}{PART}){{0,3}}",
}
PERSONAL = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())
PERSONAL_OR_WORD = f"{PERSONAL}|(?:{EDGE}{NAME})"
TOKEN_STARTS = ["eyJ", "sk-", "xox", "AKIA", "ASIA", "gho_", "ghp_", "ghr_", "ghs_", "ghu_"]
ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _luhn(digits: Column) -> Column:
    """The sum that is a multiple of ten for valid card numbers."""
    def weighed(digit, i):
        doubled = digit.try_cast("int") * (1 + i % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), weighed), F.lit(0), lambda total, digit: total + digit) % 10


def _mod97(account: Column) -> Column:
    """An account number's remainder by 97, country and check digits moved to its end; 1 for valid ones."""
    def add(rest, char):
        value = F.instr(F.lit(ALPHABET), char) - 1
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97
    return F.aggregate(F.split(F.concat(account.substr(F.lit(5), F.length(account)), F.substring(account, 1, 4)), ""), F.lit(0), add)


def _plain(entity: Column) -> Column:
    return F.upper(F.regexp_replace(entity, r"[^\p{L}\p{N}]", ""))


def _kind(entity: Column) -> Column:
    """What an entity is; null for numbers whose check digits are wrong, which are no personal data."""
    matches = lambda *names: entity.rlike("^(?:" + "|".join(PATTERNS[name] for name in names) + ")$")
    number = _plain(entity)
    size = F.length(number)
    is_card = (_luhn(number) == 0) & ((size >= 15) | (size == 14) & number.startswith("3") | (size == 13) & number.startswith("4"))
    return (F.when(entity.contains("@"), "email").when(entity.rlike(f"^{TITLE}"), "name").when(entity.rlike(f"^{NAME}$"), "word")
            .when(matches("ip"), "ip").when(matches("ip6"), "ip6").when(matches("secret"), "secret")
            .when(matches("iban"), F.when(_mod97(number) == 1, "iban")).when(matches("phone", "national", "local"), "phone")
            .when(is_card, "card"))


def _identity(entity: Column, kind: Column) -> Column:
    """What different spellings of one entity have in common."""
    return (F.when(kind.isin("iban", "phone", "card"), _plain(entity))
            .when((kind == "secret") & entity.rlike(f"^{TOKEN}"), entity).otherwise(F.lower(entity)))


def _surrogate(key: str) -> Column:
    """A stand-in from a keyed hash of the identity and the number of the attempt."""
    kind, identity, attempt = F.col("kind"), F.col("identity"), F.col("attempt")
    digest = F.sha2(F.concat_ws("|", F.lit(key), "kind", identity, attempt.cast("string")), 512)
    digits, letters = F.translate(digest, "abcdef", "012345"), F.translate(digest, "0123456789abcdef", "abcdefghijklmnop")
    octet = lambda i: F.conv(F.substring(digest, 2 * i + 1, 2), 16, 10)
    email = F.concat(F.substring(letters, 1, 8), letters.substr(F.lit(9), attempt), F.lit("."), F.substring(digits, 100, 2), F.lit("@example.com"))

    # Digits stand for digits and letters for letters; what tells the kind of a number or secret stays.
    is_hex = (kind == "ip6") | identity.rlike("^[0-9a-f]{32,}$")
    drawn = F.slice(F.split(F.repeat(digest, F.ceil(F.length(identity) / 128).cast("int")), ""), F.lit(1), F.length(identity))
    alike = F.array_join(F.zip_with(F.split(identity, ""), drawn, lambda old, new:
                         F.when(~old.rlike(r"[\p{L}\p{N}]"), old).when(is_hex, new).when(old.rlike("[0-9]"), F.translate(new, "abcdef", "012345"))
                         .when(old == F.upper(old), F.upper(F.translate(new, "0123456789", "ghijklmnop"))).otherwise(F.translate(new, "0123456789", "ghijklmnop"))), "")
    start = F.when(kind == "secret", F.regexp_extract(identity, f"^{TOKEN}", 0)).when(kind == "card", F.substring(identity, 1, 1)).when(
        kind == "iban", F.substring(identity, 1, 2)).when(kind == "phone", F.regexp_extract(identity, "^0?", 0)).otherwise("")
    alike = F.concat(start, alike.substr(F.length(start) + 1, F.length(identity)))
    body = alike.substr(F.lit(1), F.length(identity) - 1)
    card = F.concat(body, ((10 - _luhn(F.concat(body, F.lit("0")))) % 10).cast("string"))
    country, account = F.substring(alike, 1, 2), alike.substr(F.lit(5), F.length(identity))
    iban = F.concat(country, F.lpad((98 - _mod97(F.concat(country, F.lit("00"), account))).cast("string"), 2, "0"), account)

    pick = lambda values, i: F.element_at(F.array(*map(F.lit, values)), (F.conv(F.substring(digest, i, 4), 16, 10).cast("int") % len(values)) + 1)
    name = F.lit(None).cast("string")
    for group, names in NAMES.items():
        syllables = SYLLABLES[group.split("_")[0]]
        made = F.concat(*[pick(syllables, 5 + 4 * i) for i in range(8)]).substr(F.lit(1), 2 + 2 * F.least(attempt, F.lit(7)))
        name = F.when(identity.startswith(f"{group} "), F.when(attempt == 0, pick(names, 1)).otherwise(
            F.initcap(F.concat(made, F.lit(ENDINGS[group]))))).otherwise(name)
    return (F.when(kind == "email", email).when(kind == "ip", F.concat_ws(".", *[octet(i) for i in range(4)])).when(kind == "name", name)
            .when(kind == "card", card).when(kind == "iban", iban).otherwise(alike))


def _in_format(entity: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate written as the entity was: its separators and capitals."""
    place = lambda i: F.length(F.regexp_replace(entity.substr(F.lit(1), i + 1), r"[^\p{L}\p{N}]", ""))
    number = F.array_join(F.transform(F.split(entity, ""), lambda c, i: F.when(c.rlike(r"[\p{L}\p{N}]"), surrogate.substr(place(i), F.lit(1))).otherwise(c)), "")
    return F.when(kind.isin("iban", "phone", "card"), number).when(entity == F.upper(entity), F.upper(surrogate)).otherwise(surrogate)


def distinct_surrogates(identities: DataFrame, key: str) -> DataFrame:
    """One surrogate per ``kind`` and ``identity``, all different and none equal to an identity of the corpus.

    The identity of a part of a name starts with its script and role, as in
    ``latin_s keller``.  Where several identities draw the same surrogate, one keeps
    it and the others draw again with the next attempt, until no clash is left.
    """
    drawn = stored(identities.withColumn("attempt", F.lit(0)).withColumn("surrogate", _surrogate(key)), "surrogates")
    own = F.when(F.col("kind") == "name", F.substring_index("identity", " ", -1)).otherwise(F.lower("identity"))
    real = stored(drawn.select("kind", own.alias("lowered"), F.lit(True).alias("real")).distinct(), "identities")
    while True:
        winners = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "identity")).alias("winner"))
        checked = stored(drawn.join(winners, ["kind", "surrogate"]).withColumn("lowered", F.lower("surrogate")).join(real, ["kind", "lowered"], "left").withColumn(
            "clash", (F.col("winner.identity") != F.col("identity")) | F.col("real").isNotNull()).drop("winner", "real", "lowered"), "checked")
        if checked.where("clash").isEmpty():
            return checked.select("kind", "identity", "surrogate")
        again = checked.withColumn("attempt", F.col("attempt") + F.col("clash").cast("int"))
        drawn = stored(again.withColumn("surrogate", F.when(F.col("clash"), _surrogate(key)).otherwise(F.col("surrogate"))).drop("clash"), "surrogates")


def _name_parts(spans: DataFrame, own: list[str], key: str) -> DataFrame:
    """The given names, initials and surname of each titled name, with what stands before each of them."""
    title = F.regexp_extract("entity", f"^{TITLE}", 0)
    name = F.col("entity").substr(F.length("title") + 1, F.length("entity"))
    parts = F.regexp_extract_all(name, F.lit(PART), F.lit(0))
    split = spans.where("kind = 'name'").withColumn("title", title).select(
        *own, "place", "title", F.size(parts).alias("parts"),
        F.posexplode(F.arrays_zip(F.slice(F.split(name, PART, -1), F.lit(1), F.size(parts)).alias("gap"), parts.alias("value"))).alias("part", "piece"))
    value, last = F.col("piece.value"), F.col("part") == F.col("parts") - 1
    has_title = lambda titles: F.col("title").rlike(EDGE + "(?:" + "|".join(titles) + r")[. ]")
    cyrillic = value.rlike(r"^\p{IsCyrillic}")
    gender = F.when(has_title(FEMALE_TITLES), "f").when(has_title(MALE_TITLES), "m").otherwise("x")
    role = F.when(last, F.when(cyrillic & value.rlike("[ая]$"), "sf").otherwise("s")).otherwise(gender)
    initial = value.endswith(".")
    letter = lambda letters: F.lit(letters).substr((F.pmod(F.xxhash64(F.lit(key), value), F.lit(len(letters))) + 1).cast("int"), F.lit(1))
    keyed = F.concat(F.when(cyrillic, letter(INITIALS["cyrillic"])).otherwise(letter(INITIALS["latin"])), F.lit("."))
    return split.select(
        *own, "place", "part", last.alias("last"), F.concat(F.when(F.col("part") == 0, F.col("title")).otherwise(""), "piece.gap").alias("before"),
        F.when(initial, keyed).otherwise(value).alias("value"), F.lit("name").alias("kind"),
        F.when(~initial, F.concat(F.when(cyrillic, "cyrillic_").otherwise("latin_"), role, F.lit(" "), F.lower(value))).alias("identity"))


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """Replace e-mail and IP addresses, phone, card and account numbers, secrets and names of persons.

    Persons are recognised by a title; every other mention of a part of their name
    in the same text is replaced too.  Card and account numbers count only with
    right check digits, and their surrogates have such digits.  The same entity gets
    the same surrogate wherever and however it is written; different entities get
    different ones, except for initials.  Surrogates keep the format: digits,
    letters and separators, capitals, titles, the number of a name's parts, the
    gender that a title implies, and the script.

    ``key`` keeps originals from being found by guessing, so it can't be empty.

    Returns one row per input row: ``doc_id``, the ``text`` and the number of ``replaced``
    entities.  Texts without personal data, empty and null ones stay as they are;
    repeated rows are all returned and treated alike; an empty table gives no rows.
    """
    if not key:
        raise ValueError("surrogates need a key; without one the originals could be found by guessing")
    text, own = F.col("text"), ["doc_id", "text_hash"]
    # Searching for fixed strings is much faster than a pattern with as many branches.
    contains = lambda words: reduce(or_, [text.contains(word) for word in words])
    named = contains(TITLES) & text.rlike(PATTERNS["name"])
    hint = text.rlike("[0-9@]") | contains(TOKEN_STARTS)
    find = lambda pattern: F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    entities = F.when(named, find(PERSONAL_OR_WORD)).when(hint, find(PERSONAL))
    spans = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), entities.alias("entities"))
                   .where(F.size("entities") > 0).dropDuplicates(own)
                   .select(*own, F.posexplode("entities").alias("place", "entity")).withColumn("kind", _kind(F.col("entity"))), "spans")

    names = stored(_name_parts(spans, own, key), "names")
    known = names.where("identity is not null").groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.lower("value").alias("_value")).agg(
        F.min("identity").alias("identity"))
    single = [*own, "place", F.lit(0).alias("part"), F.lit(True).alias("last"), F.lit("").alias("before"), F.col("entity").alias("value")]
    mentions = spans.where("kind = 'word'").join(
        known, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")) & (F.lower("entity") == F.col("_value")), "left").select(
        *single, F.lit("name").alias("kind"), "identity")
    others = spans.where("kind is null or kind not in ('name', 'word')").select(
        *single, "kind", F.when(F.col("kind").isNotNull(), _identity(F.col("entity"), F.col("kind"))).alias("identity"))
    found = stored(names.unionByName(mentions).unionByName(others), "entities")

    surrogates = distinct_surrogates(found.where("identity is not null").select("kind", "identity").distinct(), key)
    new = found.join(surrogates, ["kind", "identity"]).withColumn("value", _in_format(F.col("value"), F.col("kind"), F.col("surrogate"))).drop("surrogate")
    # A zero byte ends each entity, so that names of several parts become one string again.
    written = F.concat("before", "value", F.when(F.col("last"), F.lit("\0")).otherwise(""))
    by_document = (found.where("identity is null").unionByName(new).groupBy(*own)
                   .agg(F.array_sort(F.collect_list(F.struct("place", "part", written.alias("written")))).alias("found"),
                        F.count(F.when(F.col("last") & F.col("identity").isNotNull(), 1)).cast("int").alias("replaced"))
                   .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "replaced",
                           F.split(F.array_join("found.written", ""), "\0", -1).alias("written")).where("replaced > 0"))
    gaps = F.when(named, F.split(text, PERSONAL_OR_WORD, -1)).otherwise(F.split(text, PERSONAL, -1))
    replaced = F.array_join(F.zip_with(gaps, "written", lambda gap, new: F.concat(gap, new)), "")
    return (docs.select("doc_id", "text").join(by_document, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left")
            .select("doc_id", F.when(F.col("written").isNotNull(), replaced).otherwise(text).alias("text"),
                    F.coalesce("replaced", F.lit(0)).alias("replaced")))
