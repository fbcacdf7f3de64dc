"""Tests for license scanning. The copyright holders and modified licenses are fictional."""

import hashlib
import random
import re
import textwrap

from embedmill.llm import canonical_text
from embedmill.llm.license_texts import (
    END_OF_TERMS,
    LICENSE_TEXTS,
    iter_long_license_texts,
)
from embedmill.llm.licenses import load_builtin_licenses, read_licenses, scan_licenses
from embedmill.llm.queries import document_licenses
from tests.doubles import get_executed_plan, collect_tuples
from tests.llm.inputs import EDGE_CASE_TEXTS, make_documents

MIT, _, BSD = (text for *_, text in LICENSE_TEXTS[:3])
LONG_LICENSE_TEXTS = dict(reversed(list(iter_long_license_texts())))
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
BSD_WITH_HOLDER = (
    BSD.replace("the copyright holder", "Made-Up Widgets, Inc.")
    .replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "ANN EXAMPLE")
    .replace("THE COPYRIGHT HOLDER OR", "THE REGENTS OR")
)


def format_as_comment(text: str, width: int) -> str:
    return textwrap.fill(text, width, initial_indent=" * ", subsequent_indent=" * ")


def plain_form(text: str) -> str:
    """Normalize text word by word. Only detects copyright notices like "Copyright 2..." or "... (c)"."""
    tokens, prev_word = [], ""
    for line in text.lower().replace("&", "and").split("\n"):
        words, in_copyright = line.split(), False
        for word, next_word in zip(words, [*words[1:], ""]):
            token = "".join(filter(str.isalnum, word))
            in_copyright &= token not in canonical_text.LICENSE_TERM_WORDS
            in_copyright |= word == "copyright" and next_word.startswith(
                ("2", "(c)", "[")
            )
            in_copyright |= prev_word == "inc." and word.startswith("<")
            is_list_marker = (
                re.fullmatch(r"\(?(\d\d?[.)]|[a-z]\))", word) and prev_word != "version"
            )
            tokens += [] if in_copyright or is_list_marker else [token]
            in_copyright &= len(word) == 2 or not word.endswith((".", ".,"))
            prev_word = word if token else prev_word
    normalized = "".join(tokens)
    for variant, canonical in canonical_text.SPELLING_VARIANTS.items():
        normalized = normalized.replace(variant, canonical)
    for start, end in canonical_text.HOLDER_DELIMITERS * (
        "innoeventshall" in normalized
    ):
        normalized = re.sub(f"{start}.{{1,120}}?{end}", start + end, normalized)
    return normalized.replace("allrightsreserved", "") or normalized


def test_scan_matches_reference_on_generated_documents(spark):
    license_lookup = {
        plain_form(text): name for name, text in load_builtin_licenses(spark).collect()
    }
    rng, texts = random.Random(0), []
    copyrights = [
        "",
        "Copyright 2020 Ann B. Example.",
        "Copyright (c) 2019-2031 Made-Up Widgets, Inc.",
    ]
    suffixes = [
        "",
        "",
        "",
        " Commercial use is forbidden.",
        " Licensed under the ISC License.",
    ]
    for body in [MIT, BSD, BSD_WITH_HOLDER, "", *LONG_LICENSE_TEXTS.values()] * 6:
        body = rng.choice([body, body.upper(), body.replace("License", "Licence")])
        body = rng.choice([body, body, body.replace(" any ", " some ", 1)])
        code = rng.choice(
            ["", "", "\nimport this\n# SPDX-License-Identifier: CC-BY-4.0"]
        )
        texts.append(f"{rng.choice(copyrights)}{rng.choice(suffixes)}\n\n{body}{code}")
    expected = []
    for doc_id, text in enumerate(texts):
        normalized = plain_form(text)
        parts = {*map(plain_form, [*text.split("\n"), *re.split(r"\n\s*\n", text)])}
        matches = {
            name
            for key, name in license_lookup.items()
            if key in parts or key[199:] and key in normalized
        }
        notices = (
            [license_lookup[normalized]]
            if normalized in license_lookup
            else sorted(matches)
        )
        digest = hashlib.sha256(normalized.encode()).hexdigest()
        expected.append((doc_id, digest, license_lookup.get(normalized), notices))
    assert collect_tuples(scan_licenses(make_documents(spark, texts))) == expected
    assert 15 < sum(row[2] is not None for row in expected) < 50


def test_detects_long_licenses_regardless_of_formatting(spark):
    formatters = [
        str,
        lambda text: " ".join(text.split()),
        lambda text: "\n\n".join(
            format_as_comment(paragraph, 110) for paragraph in text.split("\n\n")
        ),
        lambda text: text.partition(END_OF_TERMS)[0],
        lambda text: text.replace(
            "[yyyy] [name of copyright owner]", "2031 Made-Up Widgets, Inc."
        ),
    ]
    names, texts = zip(
        *(
            (name, fmt(text))
            for name, text in LONG_LICENSE_TEXTS.items()
            for fmt in formatters
        )
    )
    actual = collect_tuples(
        scan_licenses(make_documents(spark, texts)), "doc_id", "license", "notices"
    )
    assert [row[1:] for row in actual] == [(name, [name]) for name in names]
    assert {"Apache-2.0", "CC0-1.0", "GPL-2.0-only", "LGPL-2.1-only", "MPL-2.0"} < set(
        names
    )


def test_ignores_copyright_notice_but_not_trailing_text(spark):
    cases = {
        "Copyright 2020 Ann. Licensed under the MIT License.": ("MIT", ["MIT"]),
        "Code.\nCopyright 2020 Ann. All rights reserved.": (
            None,
            [ALL_RIGHTS_RESERVED],
        ),
        "Copyright 2020 Ann <ann@example.com> "
        + " ".join(MIT.split()): ("MIT", ["MIT"]),
        f"© 2020 Made-Up Co., Ltd. and contributors\n{BSD_WITH_HOLDER}": (
            "BSD-3-Clause",
            ["BSD-3-Clause"],
        ),
        f"Copyright 2020 Ann. Commercial use is forbidden.\n{MIT}": (None, ["MIT"]),
        f"Copyright 2020 Ann, not for resale\n{MIT}": (None, ["MIT"]),
        f"Copyright 2020 Made-Up Inc. Pay us first.\n{MIT}": (None, ["MIT"]),
        f"{format_as_comment(MIT, 60)}\nint main() {{}}\n{BSD}": (
            None,
            ["BSD-3-Clause", "MIT"],
        ),
        "copyright 2020 " * 50_000
        + "in no event shall " * 50_000
        + MIT[:200] * 999: (None, []),
    }
    actual = collect_tuples(
        scan_licenses(make_documents(spark, cases)), "doc_id", "license", "notices"
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_ignores_formatting_spelling_and_copyright_lines_but_not_wording(spark):
    bsd_with_bullets = re.sub(r"(?m)^\d\.", "  *", BSD).replace(" holder", "\nowner")
    cases = {
        f"MIT Licence\r\n\r\nCopyright (c) 2031 Ann Example\r\n{MIT.upper()}": (
            "MIT",
            ["MIT"],
        ),
        f"/* © Example Ltd\n{format_as_comment(MIT, 17)}\n */": ("MIT", ["MIT"]),
        MIT.replace("sublicense", "sub-licence")
        .replace('"', "“")
        .replace(" and ", " & "): ("MIT", ["MIT"]),
        f"Copyright 2030, Example\nAll rights reserved.\n{bsd_with_bullets}": (
            "BSD-3-Clause",
            ["BSD-3-Clause"],
        ),
        MIT.replace("free of charge", "for a fee"): (None, []),
        f"{MIT}\nExcept on Sundays.": (None, ["MIT"]),
        "Text.\nRELEASED UNDER THE MIT LICENCE\n# SPDX-License-Identifier: Apache-2.0": (
            None,
            ["Apache-2.0", "MIT"],
        ),
        "Code.\n\nThis work is licensed under\nCC BY-SA 4.0.\n \nMore.": (
            None,
            ["CC-BY-SA-4.0"],
        ),
        "This is not released under the MIT License.": (None, []),
        f"{EDGE_CASE_TEXTS[-1]}\nLicensed under CC BY-NC 4.0.": (
            None,
            ["CC-BY-NC-4.0"],
        ),
    }
    actual = collect_tuples(
        scan_licenses(make_documents(spark, cases)), "doc_id", "license", "notices"
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_builtin_licenses_match_themselves_without_python_udfs(spark):
    licenses_df = load_builtin_licenses(spark).selectExpr(
        "xxhash64(text) AS doc_id", "text", "license AS own"
    )
    result_df = scan_licenses(licenses_df)
    assert result_df.join(licenses_df, "doc_id").where("NOT license <=> own").isEmpty()
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result_df))


def test_edge_case_and_duplicate_rows_match_no_license(spark):
    ids = [*range(len(EDGE_CASE_TEXTS)), 5, None]
    rows = collect_tuples(
        scan_licenses(
            make_documents(spark, [*EDGE_CASE_TEXTS, "One  two\n", "ONE, TWO"], ids)
        )
    )
    assert [(row[0], *row[2:]) for row in rows] == [
        (doc_id, None, []) for doc_id in [None, *ids[:-2]]
    ]
    assert rows[0][1] == rows[6][1] == hashlib.sha256(b"onetwo").hexdigest()
    assert scan_licenses(make_documents(spark, [])).isEmpty()


def test_reads_custom_licenses_from_directory_and_breaks_ties_by_name(spark, tmp_path):
    files = {"B-1.0.txt": "Use it\nwell.", "A-1.0": "USE IT WELL", "Blank.txt": "-"}
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    docs = make_documents(spark, ["use it, well", "", "All rights reserved."])
    result_df = scan_licenses(docs, read_licenses(spark, str(tmp_path)))
    assert collect_tuples(result_df, "doc_id", "license") == [
        (0, "A-1.0"),
        (1, None),
        (2, None),
    ]


def test_detects_custom_license_with_arbitrary_wording_mid_line(spark):
    license_text = " ".join(f"Rule {i}: be kind." for i in range(100, 130))
    licenses_df = spark.createDataFrame(
        [("Kind-1.0", license_text)], "license string, text string"
    )
    result_df = scan_licenses(
        make_documents(spark, [f"Before. {license_text} After."]), licenses_df
    )
    assert collect_tuples(result_df, "license", "notices") == [(None, ["Kind-1.0"])]


def test_query_detects_all_license_notices(spark, sample_tables, run_sql):
    select_clause = (
        "SELECT doc_id, regexp_matches(text, '(?i)licensed|license\\.|rights reserved')"
    )
    expected = (
        run_sql(f"{select_clause} FROM documents ORDER BY 1").to_pydict().values()
    )
    result_df = document_licenses(spark, sample_tables).selectExpr(
        "doc_id", "size(notices) > 0 AS any"
    )
    assert (
        collect_tuples(result_df) == list(zip(*expected))
        and not result_df.where("any").isEmpty()
    )
