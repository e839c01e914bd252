"""Personal data in texts, replaced by keyed surrogates of the same kind.

The same value gets the same surrogate everywhere and different values get different ones, also none
that is itself a value of the corpus. Surrogates keep the form of what they replace: digits
stay digits, vowels and consonants of a script stay such, capitals stay capitals, and given names keep
their gender. Without the key they can't be traced back.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerocast.llm.rows import settled

FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Frau", "Señora", "Madame", "Mme", "г-жа"]
MALE_TITLES = ["Mr", "Herr", "Señor", "Monsieur", "г-н"]
FEMALE_NAMES = """Alice Amanda Amelia Amy Ana Andrea Angela Anja Anna Anne Barbara Beatriz Brigitte Camille Carla Carmen Carol
Caroline Catherine Charlotte Christine Claudia Cristina Daniela Deborah Diana Elena Elizabeth Emily Emma Eva Françoise Hannah Heike
Helen Helga Ingrid Isabel Isabelle Jane Janet Jennifer Jessica Joanna Julia Julie Karen Karin Kate Katharina Katherine Laura Lena Linda Lisa
Lucía Margaret Maria Marie María Marta Martina Mary Megan Melissa Michelle Monika Nancy Natalie Nathalie Nicole Olivia Patricia Petra
Pilar Rachel Rebecca Renate Sabine Sandra Sara Sarah Sofia Sophie Stephanie Susan Susanne Sylvie Teresa Ursula Valérie Victoria
Анастасия Анна Виктория Екатерина Елена Ирина Людмила Мария Наталья Ольга Светлана Татьяна Юлия""".split()
MALE_NAMES = """Adam Alain Alejandro Alexander Andreas Andrew Anthony Antonio Benjamin Bernd Brian Carlos Charles Christian Christopher Daniel
David Diego Dieter Dominique Donald Edward Eric Felix Fernando Francisco François Frank George Hans Heinz Henry Jack Jacques James
Javier Jean Jeff Jens Joe Johann John Jonas Jonathan Jorge Joseph José Juan Jürgen Karl Kevin Klaus Lars Lukas Luis Luca Manuel Marc Mark Markus
Martin Matthew Matthias Max Michael Michel Miguel Nicolas Oliver Olivier Pablo Patrick Paul Pedro Peter Philippe Pierre Rafael Ralf Richard
Robert Ronald Ryan Samuel Scott Sebastian Sergio Simon Stefan Stephen Steven Thomas Tim Tom Uwe Walter William Wolfgang
Александр Алексей Андрей Владимир Дмитрий Иван Игорь Михаил Николай Павел Сергей Юрий""".split()
TITLES = "|".join([*FEMALE_TITLES, *MALE_TITLES, "Dr", "Prof"])
GIVEN_NAMES = "|".join(FEMALE_NAMES + MALE_NAMES)
INTRODUCED = ("(?:[Mm]y name is|[Mm]ein Name ist|[Ii]ch heiße|[Jj]e m'appelle|[Mm]e llamo|[Mm]i nombre es|[Мм]еня зовут|"
              "[Nn]ame:|Dear) ")
NAME = r"\p{Lu}[\p{L}'-]*+"
HEX = "[0-9a-fA-F]{1,4}"
PHONES = [
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}",
    r"\+\d(?:[ ()./-]{0,2}\d){7,14}",  # international, in any other grouping
    r"0[1-9]\d{7,9}", r"(?:0[1-9]\d{0,3}[ /-]|\(0[1-9]\d{0,3}\) ?)\d{5,8}",  # national, in one or two groups
    r"0[1-9](?:[ .-]\d{2}){4}", r"0[1-9]\d{1,3}[ /-]\d{2,4}(?: \d{2,4}){1,3}",  # in short groups
]
CARDS = [r"\d{4}(?:[ -]?\d{4}){3}(?:[ -]?\d{3})?", r"3[47]\d{2}[ -]?\d{6}[ -]?\d{5}", r"3[0689]\d{2}[ -]?\d{6}[ -]?\d{4}", r"4\d{12}"]
KEYS = [r"(?:AKIA|ASIA)[0-9A-Z]{16}", r"[0-9a-f]{40}", r"gh[opsur]_[0-9A-Za-z]{36,}", r"github_pat_\w{22,}", r"glpat-[\w-]{20,}",
        r"sk-[\w-]{20,}", r"[rs]k_(?:live|test)_[0-9A-Za-z]{16,}", r"AIza[\w-]{35}", r"xox[abeoprs]-[\w-]{10,}",
        r"eyJ[\w-]+\.[\w-]+\.[\w-]+"]
ASSIGNED = "(?i:password|passwd|pwd|secret|token|api_?key)="
KINDS = {  # the first kind that fits a mention is its kind
    "email": r"(?<![\w.%+-])[\w.%+-]++@[\w-]++(?:\.[\w-]++)+",
    "person": rf"(?=[\p{{Lu}}г])(?<!\p{{L}})(?:(?:{TITLES})\.? {NAME}(?: {NAME})?|(?:{GIVEN_NAMES}) (?:\p{{Lu}}\. )?{NAME})"
              rf"|(?=\p{{Lu}})(?<={INTRODUCED})(?!(?:Sir|Madam|All|Customer|Team)\b){NAME}(?: {NAME})?",
    "address": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)",
    "address6": rf"(?<![\w:])(?=[a-fA-F:]*\d)(?:(?:{HEX}:){{7}}{HEX}|(?:{HEX}(?::{HEX}){{0,6}})?::(?:{HEX}(?::{HEX}){{0,6}})?)(?![\w:])",
    "account": r"(?<!\w)(?=(?:[A-Z ]*\d){9})[A-Z]{2}\d{2}(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: \d[0-9A-Z]{0,2})?)(?!\w)",
    "card": rf"(?<![\w+])(?:{'|'.join(CARDS)})(?!\w)",
    "phone": rf"(?<!\w)(?:{'|'.join(PHONES)})(?!\w|\.\d)",
    "secret": rf"(?<!\w)(?:{'|'.join(KEYS)})(?!\w)|(?<=[=\"'])(?<={ASSIGNED}[\"']?)[^\s\"']++|(?<=PRIVATE KEY-----)[\s\w+/=]++(?=-----END)",
}
# No mention starts right after a plain letter, so most places in a text need none of the patterns.
ANY = rf"(?<![A-Za-z])(?:{'|'.join(KINDS.values())})"
# No mention is without one of these; cheap to look for, as each is tried only at a rare sign of its own or at a likely first letter.
HINT = (rf"[@\d]|=(?<={ASSIGNED})|[_-](?<=г-|sk-|glpat-|github_|k_live_|k_test_)|gh._|xox"
        rf"|(?=\p{{Lu}})(?:PRIVATE KEY|AKIA|ASIA|AIza|J(?<=eyJ)|(?<!\p{{L}})(?:{TITLES}|{GIVEN_NAMES})[. ])"
        rf"|(?=[DIJMNijmnМм])(?:{INTRODUCED})")
REDRAWS = 4  # attempts that keep the length; each later one is a sign longer, so every value finds a free surrogate
LETTERS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxz", "AEIOU", "BCDFGHJKLMNPQRSTVWXZ",
           "аеиоу", "бвгдзклмнпрст", "АЕИОУ", "БВГДЗКЛМНПРСТ"]
PLAIN = ("àáâãäåèéêëìíîïòóôõöùúûüyýñçßÀÁÂÃÄÅÈÉÊËÌÍÎÏÒÓÔÕÖÙÚÛÜYÝÑÇ", "aaaaaaeeeeiiiiooooouuuuiincsAAAAAAEEEEIIIIOOOOOUUUUIINC")
GIVEN = {
    ("female", "latin"): ["Alma", "Clara", "Edith", "Irma", "Laura", "Nora", "Paula", "Vera"],
    ("male", "latin"): ["Anton", "Conrad", "Emil", "Hugo", "Leon", "Oscar", "Rolf", "Victor"],
    ("female", "cyrillic"): ["Алла", "Вера", "Нина", "Ольга"],
    ("male", "cyrillic"): ["Антон", "Егор", "Олег", "Павел"],
}


def kind_of(mention: Column) -> Column:
    """The kind of a mention by its form alone; names that only the words before them gave away look like names."""
    kinds = [F.when(mention.rlike(f"^(?:{p})$"), k) for k, p in KINDS.items() if k != "secret"]
    return F.coalesce(*kinds, F.when(mention.rlike(rf"^{NAME}(?: {NAME})?$"), "person"), F.lit("secret"))


def value_of(mention: Column) -> Column:
    """What identifies the holder: a person's last name, else the whole mention."""
    return F.when(kind_of(mention) == "person", F.substring_index(mention, " ", -1)).otherwise(mention)


def _draw(*seed: Column | str) -> Column:
    return F.sha2(F.concat_ws("\x1f", *[F.lit(s) if isinstance(s, str) else s for s in seed]), 256)


def _pick(digest: Column, i: Column, n: int) -> Column:
    """The i-th number below n drawn from a digest."""
    pair = F.substring(digest, F.pmod(i, F.lit(31)) * 2 + 1, F.lit(3))
    return F.pmod(F.conv(pair, 16, 10).cast("int") + i, F.lit(n))


def _same_form(value: Column, digest: Column, sorts: list[str] = LETTERS) -> Column:
    """``value`` with each character replaced by one of its sort; marks stay."""
    def replaced(c: Column, i: Column) -> Column:
        return F.coalesce(*[F.when(F.instr(F.lit(s), c) > 0, F.substring(F.lit(s), _pick(digest, i, len(s)) + 1, F.lit(1)))
                            for s in sorts], c)
    return F.array_join(F.transform(F.split(F.translate(value, *PLAIN), ""), replaced), "")


def _tail(kind: Column, value: Column, digest: Column, n: int) -> Column:
    """n signs to lengthen a surrogate by: letters of the script for a name, else digits."""
    def sign(i: int, signs: str) -> Column:
        return F.substring(F.lit(signs), _pick(digest, F.lit(i), len(signs)) + 1, F.lit(1))

    cyrillic = value.rlike(r"\p{IsCyrillic}")
    return F.concat(F.lit(""), *[
        F.when(kind != "person", sign(i, LETTERS[0])).when(cyrillic, sign(i, LETTERS[5 + i % 2])).otherwise(
            sign(i, LETTERS[1 + i % 2])) for i in range(n)])


def _given_surrogate(kind: Column, value: Column, key: str, attempt: int) -> Column:
    """A given name of the same gender and script; from the third attempt on a double one, then ever longer."""
    def one(i: int) -> Column:
        digest = _draw(key, "given", value, str(attempt), str(i))
        names = {k: F.get(F.array(*map(F.lit, v)), _pick(digest, F.lit(0), len(v))) for k, v in GIVEN.items()}
        cyrillic = value.rlike(r"\p{IsCyrillic}")
        return F.when(kind == "female", F.when(cyrillic, names["female", "cyrillic"]).otherwise(names["female", "latin"])).otherwise(
            F.when(cyrillic, names["male", "cyrillic"]).otherwise(names["male", "latin"]))

    return F.concat_ws("-", *[one(i) for i in range(1 + attempt // 2)])


def surrogate(kind: Column, value: Column, key: str, attempt: int) -> Column:
    digest = _draw(key, kind, value, str(attempt))
    tail = _tail(kind, value, _draw(key, "tail", kind, value, str(attempt)), max(0, attempt - REDRAWS + 1))
    user, site = F.substring_index(value, "@", 1), F.regexp_extract(value, r"@([^.]*)", 1)
    country = F.regexp_extract(value, r"^(\+\d{1,3}|\(?0)?", 0)
    number = F.substring(value, F.length(country) + 1, F.length(value))
    same = (F.when(kind == "email", F.concat(_same_form(user, digest), tail, F.lit("@"),
                                             _same_form(site, _draw(key, "site", site)), F.lit(".example")))
            .when(kind == "address", F.array_join(F.transform(F.split(value, r"\."), lambda _, i: (
                _pick(digest, i, 254) + 1).cast("string")), "."))
            .when(kind == "address6", _same_form(value, digest, ["0123456789abcdef", "ABCDEF"]))
            .when(kind == "account", F.concat(F.substring(value, 1, 2), _same_form(F.substring(value, 3, 40), digest)))
            .when(kind == "card", F.concat(F.substring(value, 1, 1), _same_form(F.substring(value, 2, 40), digest)))
            .when(kind == "phone", F.concat(country, _same_form(number, digest)))
            .otherwise(_same_form(value, digest)))
    return F.when(kind.isin("female", "male"), _given_surrogate(kind, value, key, attempt)).when(
        kind == "email", same).otherwise(F.concat(same, tail))


def name_surrogates(values: DataFrame, key: str) -> DataFrame:
    """Rows (value, kind, surrogate) for distinct rows (value, kind), all surrogates different.

    Of values that drew the same surrogate the smallest keeps it; the others, and those that hit a
    real value, draw again until none is left, after REDRAWS attempts with longer surrogates.
    """
    waiting, done = settled(values), None
    taken = values.select(F.col("value").alias("surrogate"))
    for attempt in count():
        drawn = waiting.withColumn("surrogate", surrogate(F.col("kind"), F.col("value"), key, attempt))
        first = drawn.groupBy("surrogate").agg(F.min(F.struct("value", "kind")).alias("first")).join(
            taken, "surrogate", "left_anti")
        named = settled(first.select("first.*", "surrogate"))
        done = named if done is None else done.unionByName(named)
        taken = taken.unionByName(named.select("surrogate"))
        waiting = settled(waiting.join(named, ["value", "kind"], "left_anti"))
        if waiting.isEmpty():
            return done


def given_name(mention: Column) -> tuple[Column, Column]:
    """A person's given name, empty without one, and whether it is "female" or "male"."""
    given = F.regexp_extract(mention, rf"^(?:(?:{TITLES})\.? )?+({NAME}) (?:\p{{Lu}}\. )?{NAME}$", 1)
    female = mention.rlike(f"^(?:{'|'.join(FEMALE_TITLES)})[. ]") | (
        given.isin(FEMALE_NAMES) & ~mention.rlike(f"^(?:{'|'.join(MALE_TITLES)})[. ]"))
    return given, F.when(female, "female").otherwise("male")


def _rewritten(mention: Column, value: Column, new: Column, new_given: Column) -> Column:
    """The mention with its value and given name replaced; a title stays."""
    title = F.regexp_extract(mention, rf"^(?:(?:{TITLES})\.? )?", 0)
    return F.when(value == mention, new).otherwise(F.concat(title, F.coalesce(F.concat(new_given, F.lit(" ")), F.lit("")), new))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text`` and their number in ``n_replaced``.

    All other columns and rows stay, repeated ones too; a null text stays null with 0 replaced. An
    input column named n_replaced is replaced. Only documents with a mention take part in joins.
    """
    names = [c for c in docs.columns if c.lower() != "n_replaced"]
    # Written once, as the search for mentions takes nearly all of the time.
    found = settled(docs.select(
        F.monotonically_increasing_id().alias("row"), F.struct(*[F.col(f"`{c}`") for c in names]).alias("doc"),
        F.coalesce(F.when(F.col("text").rlike(HINT), F.regexp_extract_all("text", F.lit(ANY), F.lit(0))),
                   F.array().cast("array<string>")).alias("mentions")))
    clean = found.filter(F.size("mentions") == 0).select("doc.*", F.lit(0).alias("n_replaced"))
    held = found.filter(F.size("mentions") > 0)

    mentions = held.select("row", F.posexplode("mentions").alias("i", "mention")).select(
        "row", "i", "mention", kind_of(F.col("mention")).alias("kind"), value_of(F.col("mention")).alias("value"))
    given, gender = given_name(F.col("mention"))
    mentions = mentions.withColumns({"given": F.when((F.col("kind") == "person") & (given != ""), given), "gender": gender})
    values = mentions.select("value", "kind").unionByName(
        mentions.filter("given is not null").select(F.col("given").alias("value"), F.col("gender").alias("kind")))
    known = name_surrogates(values.distinct(), key)
    of_given = known.select(F.col("value").alias("given"), F.col("kind").alias("gender"), F.col("surrogate").alias("new_given"))
    new = _rewritten(F.col("mention"), F.col("value"), F.col("surrogate"), F.col("new_given"))
    by_row = mentions.join(known, ["value", "kind"]).join(of_given, ["given", "gender"], "left").groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("i", new.alias("new"))))["new"].alias("new"))
    between = F.split("doc.text", ANY, -1)
    text = F.array_join(F.flatten(F.transform(between, lambda part, i: F.array(
        part, F.coalesce(F.get("new", i), F.lit(""))))), "")
    rewritten = held.join(by_row, "row").select(
        *[text.alias(c) if c == "text" else F.col(f"doc.`{c}`").alias(c) for c in names], F.size("new").alias("n_replaced"))
    return clean.unionByName(rewritten)
