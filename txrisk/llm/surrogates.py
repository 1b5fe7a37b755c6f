"""Replace personal data by keyed surrogates of the same type, with DataFrame functions only.

An entity is reduced to what identifies it (a phone's digits, an address in lower case), and every character of
that is drawn anew from its own kind: digits, vowels and consonants of its script. One entity so has one
surrogate in all documents and spellings. Names are found by a title; their words are then replaced wherever the
document has them with a capital. Initials are left out. Surrogates that two entities share, or that are someone's real data, are
drawn again until there are none.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.frames import read_documents, stored

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: Titles by the gender they tell, the last ones none; those in the second list of each are written out, without a dot.
TITLES = {"f": (r"Mrs|Ms|Sra|Mme|Mlle", "Miss|Madam|Frau|Madame|Señora|Госпожа"),
          "m": (r"Mr|Sr", "Herr|Monsieur|Señor|Sir|Господин"),
          "": (r"Dr|Dra|Prof|Mx|Rev|Capt|Sgt|Lt", "Doctor|Professor|Reverend")}
_TITLE = "|".join(rf"(?:{short})\.?|(?:{full})" for short, full in TITLES.values())
_TITLES = rf"(?:(?:{_TITLE}) )+"
_INITIAL = r"\p{Lu}\. ?"
_WORD = r"\p{Lu}(?:['’]\p{Lu})?[\p{L}\p{M}]{1,30}+"
_WORDS = rf"{_WORD}(?:-{_WORD})*+"
#: Country codes by how many digits follow them. After any other, a number has up to 15 digits in all.
COUNTRY_CODES = {8: "45|47|65|852", 9: "27|31|32|33|34|41|48|61|64|66|84|212|351|353|380|420|966|971|972",
                 10: "1|7|20|39|44|52|57|63|90|91|92|98", 11: "55|86"}
_NEXT = r"\)?[ ./-]?\(?\d"
_ABROAD = "|".join(rf"(?:{codes})(?: ?\(0\))?(?:{_NEXT}){{{n}}}(?!\d)" for n, codes in COUNTRY_CODES.items())
_PHONES = (
    r"(?:\+?\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[.-])\d{3,4}[ .-]\d{3,4}",
    rf"(?:(?<!\w)\+|(?<!\d[.,])00)(?:{_ABROAD}|[1-9](?:{_NEXT}){{6,14}})",
    r"(?:\d{1,3}[ .-])?\d{3} \d{3}[ .-]\d{4}",
    # with the zero of national calls: in pairs, in two or three groups, in one
    r"(?<!\d[.,])0(?:\d(?:[ .-]\d\d){4}|\d[ -]\d{4}[ -]\d{4}|\d{2,4}[ /-]\d{3,4}[ -]?\d{3,4}|[1-9]\d{8,9})",
)
#: How the keys of common services begin; surrogates keep it.
KEY_STARTS = (r"(?:AKIA|ASIA|AIza|gh[opsur]_|github_pat_|glpat-|[prs]k[_-](?:live_|test_|proj-)?|whsec_|xox[a-z]-|hf_|npm_"
              r"|pypi-|SG\.|ya29\.|eyJ)")
_KEY = "[0-9A-Za-z+/_-]"
_SECRETS = (
    r"(?<![0-9A-Za-z])(?=[a-fA-F]{0,128}\d)(?=\d{0,128}[a-fA-F])[0-9a-fA-F]{32,128}+(?![0-9A-Za-z])",
    rf"(?<![0-9A-Za-z_]){KEY_STARTS}(?=[\w.-]{{0,99}}\d)[\w-]{{16,}}+(?:\.[\w-]{{6,}}+)*+",
    # base64 without a known start: both cases, and digits between letters; longer strings are
    # files, and those with more than one slash that start with one are paths
    rf"(?<![\w+/.%-])(?!/[\w-]+/)(?={_KEY}{{32}})(?={_KEY}*?[A-Za-z]\d+[A-Za-z])(?={_KEY}*?[a-z])(?={_KEY}*?[A-Z]){_KEY}{{32,256}}+(?!{_KEY})={{0,2}}",
)
#: What to look for, in order of preference. Each pattern starts at the edge of a word, so a text is read once.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![A-Za-z0-9])",
    "ip": rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\d|\.\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<![\d+])(?:(?!00)\d{13,15}|\d{16,19}|\d{4}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{5})(?!\d)",
    "phone": rf"(?<![\d+])(?:{'|'.join(_PHONES)})(?!\d)",
    "secret": "|".join(_SECRETS),
    "name": rf"(?<![\p{{L}}]){_TITLES}(?:{_INITIAL}){{0,3}}{_WORDS}(?: (?:{_INITIAL})?{_WORDS}){{0,2}}",
}
ENTITY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: Every entity has a digit, an at sign or a title; most texts have none and need no closer look.
HINT = rf"[0-9@]|(?:{_TITLE}) "

#: Characters are drawn from the string that holds them, letters in none of them from the third.
KINDS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "àáâäèéêìíòóôöùúü",
         "аеиоуыэюя", "бвгджзклмнпрстфхцчш", "ёіїєґщйъьђјљњћџў", "αεηιουω", "άέήίόύώ", "βγδζθκλμνξπρστφχψ",
         "ãåæõøąęěőůűā", "çñśźżćńłčšžřďťňğşțđþ"]
_DIGITS = ("ssn", "phone", "card")


def _kind(surface: Column) -> Column:
    found = F.lit("name")
    for kind, pattern in reversed([p for p in PATTERNS.items() if p[0] != "name"]):
        found = F.when(surface.rlike(f"^(?:{pattern})$"), kind).otherwise(found)
    return found


def _person(surface: Column) -> Column:
    """A name without titles and initials."""
    return F.regexp_replace(F.regexp_replace(surface, f"^{_TITLES}", ""), _INITIAL, "")


def _mentions(found: Column) -> Column:
    """A pattern for the words of all names in ``found`` where they stand without a title; empty if there are none."""
    names = F.filter(found, lambda f: f.rlike(f"^{_TITLES}"))
    words = F.flatten(F.transform(names, lambda f: F.split(_person(f), "[ -]")))
    words = F.array_distinct(F.concat(words, F.transform(words, F.upper), F.transform(words, F.initcap)))
    either = F.regexp_replace(F.array_join(words, "|"), "['’]", "['’]")
    return F.when(F.size(words) > 0, F.concat(F.lit(r"|(?<![\p{L}\p{M}])(?:"), either, F.lit(r")(?![\p{L}\p{M}])"))).otherwise("")


def _elements(surface: Column, kind: Column) -> Column:
    """What identifies an entity: a name's words, else one string."""
    digits = F.regexp_replace(surface, r"\D", "")
    # a phone is known by its national number, without the country's code and the zero before it
    called = F.regexp_replace(F.regexp_replace(F.regexp_replace(surface, r"\(0\)", ""), r"\D", ""), "^0+", "")
    codes = "|".join(rf"(?:{c})(?=\d{{{n}}}$)" for n, c in COUNTRY_CODES.items())
    national = F.regexp_replace(called, f"^(?:{codes})", "")
    whole = (F.when(kind == "phone", F.when(national != called, national).otherwise(F.right(called, F.lit(10))))
             .when(kind.isin(*_DIGITS), digits).otherwise(F.lower(surface)))
    words = F.split(F.lower(F.regexp_replace(_person(surface), "’", "'")), "[ -]")
    return F.when(kind == "name", words).otherwise(F.array(whole))


def _draw(secret: str) -> Column:
    """A surrogate for ``element`` of type ``kind`` at its ``attempt``: each character drawn from its kind by a keyed hash."""
    # forms with little room, such as short names, soon clash: after a few attempts their surrogates grow
    first = F.when(F.col("kind") == "name", F.substring("element", 1, 1)).when(F.col("kind").isin(*_DIGITS), "0").otherwise("a")
    form = F.concat(F.repeat(first, F.greatest(F.col("attempt") - 3, F.lit(0)) * 2), "element")
    seed = F.concat_ws("|", F.lit(secret), "kind", "element", F.col("attempt").cast("string"))
    noise = F.concat(F.sha2(seed, 512), F.sha2(F.concat(seed, F.lit("+")), 512))  # 128 bytes as hex digits

    def number(i: Column) -> Column:
        return F.conv(noise.substr((i % 128) * 2 + 1, F.lit(2)), 16, 10).cast("int")

    # top-level domains, the ends of names (which tell gender) and the letters of hex strings keep their kind
    fixed = F.when(F.col("kind") == "email", F.length(F.substring_index("element", ".", -1))).when(
        F.col("kind") == "name", 1).otherwise(0)
    start = F.when(F.col("kind") == "secret", F.length(F.regexp_extract("element", f"^(?i:{KEY_STARTS})", 0))).otherwise(0)

    def letter(c: Column, i: Column) -> Column:
        drawn = F.when(c.rlike(r"\p{L}"), F.lit(KINDS[2]).substr(number(i) % len(KINDS[2]) + 1, F.lit(1))).otherwise(c)
        for letters in KINDS:
            drawn = F.when(F.lit(letters).contains(c), F.lit(letters).substr(number(i) % len(letters) + 1, F.lit(1))).otherwise(drawn)
        hexed = F.when(c.rlike("[a-f]"), F.lit("abcdef").substr(number(i) % 6 + 1, F.lit(1))).otherwise(drawn)
        return F.when((i < start) | (i >= F.length(form) - fixed), c).when(F.col("kind") == "secret", hexed).otherwise(drawn)

    address = F.concat_ws(".", *((number(F.lit(i)) % 254 + 1).cast("string") for i in range(4)))
    return F.when(F.col("kind") == "ip", address).otherwise(
        F.array_join(F.transform(F.split(form, ""), letter), ""))


def draw_surrogates(elements: DataFrame, secret: str) -> DataFrame:
    """One surrogate for each distinct (kind, element), different from all others and from all real elements."""
    drawn = stored(elements.withColumn("attempt", F.lit(0)).withColumn("surrogate", _draw(secret)), "surrogates")
    while True:
        first = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "element")).alias("first"))
        real = drawn.select("kind", F.col("element").alias("surrogate"), F.lit(True).alias("real"))
        clash = F.col("clash")
        checked = drawn.join(first, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left").withColumn(
            "clash", (F.col("first.element") != F.col("element")) | F.col("real").isNotNull())
        if checked.where(clash).isEmpty():
            return drawn.select("kind", "element", "surrogate")
        drawn = stored(checked.withColumn("attempt", F.col("attempt") + clash.cast("int")).select(
            "kind", "element", "attempt").withColumn("surrogate", _draw(secret)), "surrogates")


def _render() -> Column:
    """Write the surrogates in the form of the entity's surface: its punctuation, spacing and capitals."""
    code = F.element_at("surrogates", 1)
    characters = F.split("surface", "")
    held = F.when(F.col("kind").isin(*_DIGITS), F.length(F.regexp_replace("surface", r"\D", ""))).otherwise(F.length("surface"))
    more = F.greatest(F.length(code) - held, F.lit(0))  # characters that the surface has no place for
    after = lambda i: F.length(F.regexp_replace(F.col("surface").substr(i + 2, F.length("surface")), r"\D", ""))
    digits = F.array_join(F.transform(characters, lambda c, i: F.when(
        c.rlike(r"\d") & (after(i) < F.length(code)), code.substr(F.length(code) - after(i), F.lit(1))).otherwise(c)), "")
    cased = F.array_join(F.transform(characters, lambda c, i: F.when(
        c != F.lower(c), F.upper(code.substr(i + more + 1, F.lit(1)))).otherwise(code.substr(i + more + 1, F.lit(1)))), "")
    digits, cased = (F.concat(code.substr(F.lit(1), more), x) for x in (digits, cased))

    def fit(word: Column, new: Column) -> Column:
        """``new`` with the capitals of ``word``, which may be shorter."""
        like = lambda i: word.substr(F.greatest(i - F.length(new) + F.length(word), F.lit(1)) + 1, F.lit(1))
        return F.array_join(F.transform(F.split(new, ""), lambda c, i: F.when(
            (i == 0) | (like(i) != F.lower(like(i))), F.upper(c)).otherwise(c)), "")

    person = _person(F.col("surface"))
    words = F.zip_with(F.split(person, "[ -]"), "surrogates", fit)
    name = F.concat(F.regexp_extract("surface", f"^{_TITLES}", 0), F.array_join(F.zip_with(
        F.split(person, "[^ -]+", -1), words, lambda space, word: F.concat(space, F.coalesce(word, F.lit("")))), ""))
    return (F.when(F.col("kind") == "ip", code).when(F.col("kind").isin(*_DIGITS), digits)
            .when(F.col("kind") == "name", name).otherwise(cased))


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced, and ``n_entities``, how many places that were.

    ``secret`` keys the surrogates: the same one gives the same surrogates over the same entities. Who knows it can tell
    whether a guessed name or number is behind a surrogate, so it should be long, random and kept. All other columns and
    all rows stay as they are, an n_entities among them, which leaves out the count; null and empty texts hold no entities.
    n_chars, if there, is counted anew where a text changes.
    """
    if not secret:
        raise ValueError("surrogates need a secret")
    columns = docs.columns
    counts = [] if "n_entities" in columns else ["n_entities"]
    marked = F.coalesce(F.col("text").rlike(HINT) & F.col("text").rlike(ENTITY), F.lit(False))
    hits = stored(docs.where(marked).select(F.struct(*columns).alias("row"), F.monotonically_increasing_id().alias("at"))
                  .withColumn("found", F.regexp_extract_all("row.text", F.lit(ENTITY), F.lit(0)))
                  .withColumn("mentions", _mentions(F.col("found")))
                  .withColumn("found", F.when(F.col("mentions") == "", F.col("found")).otherwise(
                      F.regexp_extract_all("row.text", F.concat(F.lit(ENTITY), "mentions"), F.lit(0)))), "entities")
    places = hits.select("at", F.explode(F.array_distinct("found")).alias("surface"))
    surfaces = places.select("surface").distinct().withColumn("kind", _kind(F.col("surface")))
    parts = stored(surfaces.select("surface", "kind", F.posexplode(
        _elements(F.col("surface"), F.col("kind"))).alias("place", "element")), "elements")
    drawn = draw_surrogates(parts.select("kind", "element").distinct(), secret)
    written = parts.join(drawn, ["kind", "element"]).groupBy("surface", "kind").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "surrogate"))), lambda s: s["surrogate"]).alias("surrogates"))
    written = stored(written.select("surface", _render().alias("written")), "written")
    by_row = places.join(written, "surface").groupBy("at").agg(
        F.map_from_entries(F.collect_list(F.struct("surface", "written"))).alias("new"))
    between = F.when(F.col("mentions") == "", F.split("row.text", ENTITY, -1)).otherwise(
        F.split("row.text", F.concat(F.lit(ENTITY), "mentions"), -1))
    text = F.array_join(F.zip_with(between, "found", lambda b, f: F.concat(b, F.coalesce(F.col("new")[f], F.lit("")))), "")
    changed = hits.join(by_row, "at").select("row", text.alias("new_text"), "found").select(
        *(F.col("new_text").alias(c) if c == "text" else F.length("new_text").cast("bigint").alias(c) if c == "n_chars"
          else F.col(f"row.`{c}`") for c in columns), *(F.size("found").alias(c) for c in counts))
    return docs.where(~marked).withColumns({c: F.lit(0) for c in counts}).unionByName(changed)


def protect_documents(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """All documents with surrogates in place of personal data, keyed anew in each run unless a ``secret`` is given."""
    return replace_personal_data(read_documents(spark, data_dir), secret or token_hex(32))
