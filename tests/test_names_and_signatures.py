"""Unique names and learned signatures against plain versions in Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from catalogmend.functions import detect_format
from catalogmend.operators.learning import learn_signatures, signature_list
from catalogmend.plans.unique_names import unique_names
from catalogmend.schemas import FILE_CATALOG, RENAME_PLAN


def plain_unique_names(files: dict, plan: dict) -> dict:
    """New names by trying one number after another; keys are (workspace, file), values (document, name)."""
    kept, wanted = defaultdict(set), defaultdict(list)
    for key, (document, name) in files.items():
        if plan.get(key) is None:
            kept[key[0], document].add(name)
        else:
            wanted[key[0], document, plan[key]].append(key)
    planned = defaultdict(set)
    for workspace, document, name in wanted:
        planned[workspace, document].add(name)
    result = {}
    for (workspace, document, name), keys in wanted.items():
        reserved, number = kept[workspace, document] | planned[workspace, document], 2
        for n, key in enumerate(sorted(keys)):
            if n == 0 and name not in kept[workspace, document]:
                result[key] = name
                continue
            stem, ending = name.split(".")
            while f"{stem}_{number:04}.{ending}" in reserved:
                number += 1
            new = f"{stem}_{number:04}.{ending}"
            result[key] = new if len(new.encode("utf-16-le")) <= 400 else None
            number += 1
    return result


def test_names_equal_trying_all_numbers(spark):
    rng = random.Random(8)
    files, plan = {}, {}
    stems = ["a", "a_0002", "a_0003", "a_0005", "b", "", "_0002", "a_2", "a_00002", "é" * 193, "x\ny", "\U0001f600" * 98]
    for n in range(900):
        key, document = (n % 2, n // 2), rng.randrange(12)
        stem = rng.choice(stems)
        if rng.random() < 0.5:
            files[key], plan[key] = (document, stem), f"{stem}.{rng.choice(['jpg', ''])}"
        else:
            files[key] = (document, f"{stem}.jpg" if rng.random() < 0.9 else None)
    # One group with more than ten thousand equal names.
    for n in range(10_020):
        files[7, n], plan[7, n] = (1, "p"), "p.tif"
    files[7, 20_000] = (1, "p_9999.tif")
    files[7, 20_001] = (1, "p_10001.tif")
    catalog = [(ws, file, document, 1, name, "loc", 1, None) for (ws, file), (document, name) in files.items()]
    rows = [(ws, 5, file, files[ws, file][1], "loc", "00", "jpg", new, "jpg") for (ws, file), new in plan.items()]
    got = unique_names(spark.createDataFrame(catalog * 2, FILE_CATALOG), spark.createDataFrame(rows, RENAME_PLAN)).collect()
    assert {(r["workspace_id"], r["file_id"]): r["new_filename"] for r in got} == plain_unique_names(files, plan) and len(got) == len(plan)
    assert all((r["new_filename"] is None) == (r["outcome"] == "name_too_long") for r in got)
    assert all(r["document_id"] == files[r["workspace_id"], r["file_id"]][0] for r in got)


def test_learned_signatures_equal_plain_counts(spark):
    rng = random.Random(5)
    starts = ["FFD8FFE0", "FFD8FFE1", "FFD8", "4949", "25504446", "00"]
    rows = []
    for _ in range(3000):
        header = (rng.choice(starts) + "".join(rng.choice("01") for _ in range(16)))[:16]
        wrong = rng.random() < 0.06
        rows.append((header, "" if wrong else {"F": "jpg", "4": "tif", "2": "pdf", "0": ""}[header[0]]))
    support, total = Counter(), Counter()
    for header, extension in rows:
        for n in range(6, 17, 2):
            support[header[:n], extension] += 1
            total[header[:n]] += 1
    good = {(p, e): s for (p, e), s in support.items() if e and s >= 10 and s / total[p] >= 0.9}
    expected = {(p, e, s, s / total[p]) for (p, e), s in good.items() if not any((p[:n], e) in good for n in range(6, len(p), 2))}
    learned = learn_signatures(spark.createDataFrame(rows, "header_hex string, extension string"))
    assert expected and {tuple(r) for r in learned.collect()} == expected
    signatures = signature_list(learned)
    found = spark.createDataFrame([("FFD8FFE000000000",), ("2550444600000000",), ("0000000000000000",)], "h string")
    assert [r[0] for r in found.select(detect_format("h", signatures)).collect()] == ["jpg", "pdf", ""]
