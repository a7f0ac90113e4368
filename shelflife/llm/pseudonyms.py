"""Replace personal data in texts by surrogates of the same kind and format.

Found are e-mail addresses, telephone numbers (international, or national with separators), card
numbers of 15 or 16 digits, IPv4 and IPv6 addresses, secrets (32 or more
hexadecimal digits) and common given names. A surrogate follows from a secret key and the value, so
the same value gets the same surrogate in every document, however its digits are grouped. Digits
stay digits, letters stay letters of the same case, separators and country codes stay, and a given
name becomes one of the same gender and script. Telephone numbers are compared and changed from their
ninth digit from the end, so a number keeps its surrogate with or without its country code.

No two values share a surrogate and none keeps its own: values whose surrogates collide draw again,
all but the first, until no collision is left. Later draws have more values to choose from than the
format of the first one allows, so there is always a free one. Texts stay where they are; only the few values that
drew again are joined to the documents that hold them.

Null texts stay null, and rows and other columns are left alone. Everything runs as SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import store_table
from .rows import unpacked, with_found

# Common given names by gender and script: found in texts, and drawn from as surrogates.
NAMES = {
    "female latin": "Anna Maria Emma Julia Laura Sofia Elena Clara Alice Nora Lucia Marta Irene Helena Teresa Monika",
    "male latin": "Peter Thomas Daniel Martin Lucas Felix Simon Oscar Hugo Victor Pablo Diego Stefan Andreas Marco Julien",
    "female cyrillic": "Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана Екатерина Юлия",
    "male cyrillic": "Иван Пётр Сергей Алексей Дмитрий Николай Михаил Андрей Владимир Павел",
    "female greek": "Μαρία Ελένη Κατερίνα Σοφία Άννα Ιωάννα Δήμητρα Χριστίνα",
    "male greek": "Γιώργος Γιάννης Νίκος Κώστας Δημήτρης Παναγιώτης Μιχάλης Ανδρέας",
}
NATIONAL = "|".join([
    r"(?:1[-. ])?(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[-. ])[2-9][0-9]{2}[-. ][0-9]{4}",  # (974) 555-3436
    r"0[1-9](?:[-. ][0-9]{2}){4}",  # 01 23 45 67 89
    r"(?<![0-9] )\(?0[1-9][0-9]{1,3}\)?[ /][0-9]{3,4}[ -]?[0-9]{3,4}",  # 020 7946 0958
])
PATTERNS = {
    "email": r"[\p{L}\p{N}._%+-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "secret": r"(?<![\p{L}\p{N}])[0-9a-fA-F]{32,128}(?![\p{L}\p{N}])",
    "phone": r"(?<![\p{N}])\+[0-9]{1,3}[ -]?\(?[0-9]{2,4}\)?(?:[ -]?[0-9]{2,4}){2,4}(?![0-9])"
             rf"|(?<![\p{{L}}\p{{N}}])(?<![0-9][-.])(?:{NATIONAL})(?![-.]?[0-9])",
    "card": r"(?<![\p{N}])(?:[0-9]{4}(?:[ -]?[0-9]{4}){3}|(?:3[47][0-9]{2}|2131|1800)[ -]?[0-9]{6}[ -]?[0-9]{5})(?![0-9])",
    "ip": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9])",
    # Addresses of hosts start with four digits.
    "ip6": r"(?<![\p{L}\p{N}:])[0-9a-fA-F]{4}(?:(?::[0-9a-fA-F]{1,4}){7}|(?::[0-9a-fA-F]{1,4}){0,5}:(?::[0-9a-fA-F]{1,4}){1,6}"
           r"|(?::[0-9a-fA-F]{1,4}){0,6}::)(?![\p{L}\p{N}:])",
    **{kind: rf"(?<![\p{{L}}\p{{N}}])(?:{names.replace(' ', '|')})(?![\p{{L}}\p{{N}}])" for kind, names in NAMES.items()},
}
ANY = "|".join(PATTERNS.values())
#: From this draw on, surrogates may be longer than the values.
WIDER = 3
#: Put around the values found in a text, so that one pass both finds and separates them.
MARK = "\u0001"


def kind_of(value: Column) -> Column:
    kind = F.lit("email")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(value.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def plain(kind: Column, value: Column) -> Column:
    """The value without differences in writing."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (F.when(kind == "phone", F.right(digits, F.lit(9))).when(kind == "card", digits)
            .when(kind.isin("email", "secret", "ip6"), F.lower(value)).otherwise(value))


def digest_of(kind: Column, value: Column, draw: Column, key: str) -> Column:
    return F.sha2(F.concat_ws("\u0001", F.lit(key), kind, value, draw.cast("string")), 512)


def surrogate(kind: Column, value: Column, draw: Column, digest: Column) -> Column:
    """The surrogate of a plain value: as long as the value, but for names and late draws."""
    number = lambda i: F.conv(F.substring(digest, F.pmod(i, F.lit(62)) * 2 + 1, F.lit(4)), 16, 10).cast("int")
    pick = lambda letters, i: F.substring(F.lit(letters), number(i) % len(letters) + 1, F.lit(1))
    characters = F.split(value, "")
    domain_end = F.length(F.substring_index(value, ".", -1))

    def changed(c: Column, i: Column) -> Column:
        return (F.when((kind == "email") & (i >= F.length(value) - domain_end), c)
                .when((kind == "secret") | (kind == "ip6") & (c != ":"), pick("0123456789abcdef", i))
                .when(c.rlike("[0-9]"), pick("0123456789", i))
                .when(c.rlike(r"\p{L}"), pick("abcdefghijklmnopqrstuvwxyz", i)).otherwise(c))

    def octet(part: Column, i: Column) -> Column:
        return (F.when(draw >= WIDER, number(i) % 256).when(F.length(part) == 1, number(i) % 10).when(F.length(part) == 2, 10 + number(i) % 90)
                .otherwise(100 + number(i) % 156)).cast("string")

    out = F.when(kind == "ip", F.array_join(F.transform(F.split(value, r"\."), octet), ".")).otherwise(
        F.array_join(F.transform(characters, changed), ""))
    wide = F.regexp_replace(F.left(digest, F.lit(32)), "(?<=.)(?=(?:.{4})+$)", ":")
    out = (F.when((draw >= WIDER) & (kind == "ip6"), wide)
           .when((draw >= WIDER) & (kind == "email"), F.concat(F.right(digest, F.lit(12)), out)).otherwise(out))
    for name, names in NAMES.items():
        listed = F.array(*map(F.lit, names.split()))
        # Later draws join more names, so there are always enough.
        joined = F.transform(F.sequence(F.lit(0), draw), lambda i: F.get(listed, number(i) % len(names.split())))
        out = F.when(kind == name, F.array_join(joined, "-")).otherwise(out)
    return out


def written_like(value: Column, new: Column) -> Column:
    """Put the characters of ``new`` in the places of the last digits of ``value``, and keep everything else."""
    unchanged = F.length(F.regexp_replace(value, "[^0-9]", "")) - F.length(new)
    start = F.struct(F.lit("").alias("out"), (1 - unchanged).alias("next"))

    def put(done: Column, c: Column) -> Column:
        is_digit = c.rlike("[0-9]")
        character = F.when(is_digit & (done["next"] > 0), F.substring(new, done["next"], F.lit(1))).otherwise(c)
        return F.struct(F.concat(done["out"], character).alias("out"), (done["next"] + is_digit.cast("int")).alias("next"))

    return F.aggregate(F.split(value, ""), start, put, lambda done: done["out"])


def drawn_again(values: DataFrame, key: str) -> DataFrame:
    """``kind, plain, draw``: the values whose first surrogate was taken, with the draw that gave a free one."""
    state = store_table(values.select("kind", "plain", F.lit(0).alias("draw")), "values")
    while True:
        drawn = F.col("kind"), F.col("plain"), F.col("draw")
        given = (state.withColumn("digest", digest_of(*drawn, key))
                 .withColumn("new", surrogate(*drawn, F.col("digest"))).drop("digest"))
        first = (given.groupBy("kind", "new").agg(F.min(F.struct("draw", "plain")).alias("first"), F.count("*").alias("n"))
                 .where("n > 1").withColumnsRenamed({"kind": "of_kind", "new": "of_new"}))
        shared = given.join(first, (F.col("kind") == F.col("of_kind")) & (F.col("new") == F.col("of_new")), "left")
        taken = F.coalesce(F.col("first") != F.struct("draw", "plain"), F.lit(False)) | (F.col("new") == F.col("plain"))
        after = store_table(shared.select("kind", "plain", (F.col("draw") + taken.cast("int")).alias("draw"),
                                          taken.alias("taken")), "values")
        if after.where("taken").isEmpty():
            return state.where("draw > 0")
        state = after.drop("taken")


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced, and their number in ``n_replaced``."""
    mentions = store_table(
        docs.select("doc_id", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))).alias("value"))
        .withColumn("kind", kind_of(F.col("value")))
        .select("doc_id", "kind", plain(F.col("kind"), F.col("value")).alias("plain")), "mentions")
    again = store_table(drawn_again(mentions.select("kind", "plain").distinct(), key), "drawn-again")
    draws = (mentions.join(again, ["kind", "plain"]).select("doc_id", "kind", "plain", "draw").distinct().groupBy("doc_id")
             .agg(F.map_from_entries(F.collect_list(F.struct(F.concat_ws("\u0001", "kind", "plain"), "draw"))).alias("draws")))
    rows = with_found(docs, store_table(draws, "draws"))
    text = F.col("row.text")

    marked = F.regexp_replace(text, f"(?:{ANY})", f"{MARK}$0{MARK}")
    # Texts that hold the mark themselves are matched twice instead.
    apart = F.flatten(F.zip_with(F.split(text, ANY, -1), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)),
                                 lambda a, b: F.array_compact(F.array(a, b))))
    parts = F.when(text.contains(MARK), apart).otherwise(F.split(marked, MARK, -1))
    rows = rows.select("row", "found", parts.alias("parts"))

    # Every step binds its result, so that it is worked out once for a value and not wherever it is used.
    def step(rows: DataFrame, **new: Callable[[Column], Column]) -> DataFrame:
        old = rows.schema["parts"].dataType.elementType.names
        return rows.withColumn("parts", F.transform("parts", lambda part: F.struct(
            *(part[name].alias(name) for name in old), *(make(part).alias(name) for name, make in new.items()))))

    # Values are at odd places; what is between them has no kind.
    rows = rows.withColumn("parts", F.transform("parts", lambda part, i: F.struct(
        part.alias("value"), F.when(i % 2 == 1, kind_of(part)).alias("kind"))))
    rows = step(rows, plain=lambda part: plain(part["kind"], part["value"]))
    rows = step(rows, draw=lambda part: F.coalesce(
        F.element_at(F.col("found.draws"), F.concat_ws("\u0001", part["kind"], part["plain"])), F.lit(0)))
    rows = step(rows, digest=lambda part: F.when(part["kind"].isNotNull(), digest_of(part["kind"], part["plain"], part["draw"], key)))
    rows = step(rows, new=lambda part: F.when(part["kind"].isNotNull(), surrogate(
        part["kind"], part["plain"], part["draw"], part["digest"])))

    def rewritten(part: Column) -> Column:
        kind, value, new = part["kind"], part["value"], part["new"]
        return (F.when(kind.isNull(), value).when(kind.isin("phone", "card"), written_like(value, new))
                .when(kind.isin("secret", "ip6") & (value == F.upper(value)), F.upper(new)).otherwise(new))

    n = F.coalesce(F.floor(F.size("parts") / 2).cast("int"), F.lit(0))
    joined = F.array_join(F.transform("parts", rewritten), "")
    return unpacked(rows, text=F.when(n > 0, joined).otherwise(text), n_replaced=F.when(text.isNull(), 0).otherwise(n))
