"""Surrogates for personal data: format, coreference and distinctness. All values are made up for the test."""

from __future__ import annotations

import re

from shelflife.llm.pseudonyms import NAMES, with_surrogates

TEXTS = [
    "Mail joe.B7@mail3.example.com or +1 (017) 555-7713, card 4516744854574821.",
    "Joe.b7@mail3.example.com again, 4516-7448-5457-4821 from 97.51.17.173 token = \"8b540ef2c226668020056c2469c653445539f8d7\"",
    "Anna met Peter and Иван; Anna left.", "nothing here 12 3.14 2024-02-01", None, "", "9.9.9.9",
]


def rewritten(spark, texts, **more) -> list[str]:
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    out = with_surrogates(docs.repartition(3), key="k1", **more)
    assert out.columns == ["doc_id", "text", "found", "n_replaced"]
    return [r.text for r in sorted(out.collect(), key=lambda r: r.doc_id)]


def test_format_and_coreference(spark):
    new = rewritten(spark, TEXTS)
    mail = re.fullmatch(r"Mail (\w+\.\w\d@\w{4}\d\.\w{7}\.com) or \+1 \((\d{3})\) (\d{3})-(\d{4}), card (\d{16})\.", new[0])
    assert mail and "joe" not in new[0] and "017" != mail[2]
    again = re.fullmatch(r'(\S+) again, (\d{4})-(\d{4})-(\d{4})-(\d{4}) from (\S+) token = "([0-9a-f]{40})"', new[1])
    assert again[1] == mail[1] and "".join(again.groups()[1:5]) == mail[5]
    assert all(0 <= int(x) <= 255 for x in again[6].split(".")) and again[6] != "97.51.17.173"
    a, b, c, d = re.fullmatch(r"(\S+) met (\S+) and (\S+); (\S+) left\.", new[2]).groups()
    assert a == d and a.split("-")[0] in NAMES["female latin"] and b.split("-")[0] in NAMES["male latin"]
    assert c.split("-")[0] in NAMES["male cyrillic"] and (a, b, c) != ("Anna", "Peter", "Иван")
    assert new[3:6] == TEXTS[3:6]


def test_national_numbers_long_addresses_and_short_cards(spark):
    found = ["(974) 555-3436", "974-555-3436", "974.555.3436", "1-974-555-3436", "01 23 45 67 89", "020 7946 0958",
             "2001:db8::8a2e:370:7334", "2001:0DB8:0000:0000:0000:8A2E:0370:7334", "fe80::1",
             "378282246310005", "3782 822463 10005"]
    new = rewritten(spark, [f"at {v}, then" for v in found])
    for old, text in zip(found, new):
        shape = "".join("[0-9a-fA-F]" if c.isalnum() else re.escape(c) for c in old)
        assert re.fullmatch(f"at {shape}, then", text) and old not in text
    assert new[1][3:6] == new[2][3:6] and new[9][3:18] == new[10][3:].replace(" ", "")[:15]
    other = ["on 01-02-2024 12:30:45", "std::map cafe::Bar a::b", "2024-02-01 10:20", "aa:bb:cc:dd:ee:ff", "1 000 000 2000", "1 020 300 400"]
    assert rewritten(spark, other) == other


def test_distinct_values_stay_distinct(spark):
    # As many addresses as have this format, and more of the shortest mail addresses than there are.
    values = [".".join(f"{i:04}") for i in range(10_000)] + [f"{a}@{b}.co" for a in "abcdefghijkl0123" for b in "abcdefghijklmnopqrstuvwxyz"]
    values += [f"{a}@{b}.co" for a in "mnopqrstuvwxyz456789" for b in "abcdefghijklmnopqrstuvwxyz0123456789"]
    names = [name for listed in NAMES.values() for name in listed.split()]
    new = rewritten(spark, [f"x {v} y {v}" for v in values + names])
    found = [re.fullmatch(r"x (\S+) y \1", t)[1] for t in new]
    assert len(set(found)) == len(found)
    assert not any(a == b for a, b in zip(values + names, found))
    assert rewritten(spark, []) == []


def test_country_code_makes_no_difference(spark):
    a, b, c, d = rewritten(spark, ["+1 (974) 555-3436", "(974) 555-3436", "+44 20 7946 0958", "020 7946 0958"])
    assert a == "+1 " + b and b != "(974) 555-3436"
    assert c.replace(" ", "")[-9:] == d.replace(" ", "")[-9:] != "079460958" and c[:4] == "+44 "


def test_marks_and_long_texts(spark):
    clean = "plain words " * 200_000
    new = rewritten(spark, ["a\u0001b 97.51.17.173 \u0001", "97.51.17.173", clean, clean + "97.51.17.173"])
    assert new[0] == f"a\u0001b {new[1]} \u0001" and new[1] != "97.51.17.173"
    assert new[2:] == [clean, clean + new[1]]
