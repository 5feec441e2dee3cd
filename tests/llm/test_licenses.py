import math
import posixpath
import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from lapwright.llm.license_templates import STANDARD_TEXTS, TEMPLATES
from lapwright.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.support import generate_prose, table

BODY = generate_prose(1, 200)
GPL_NOTICE = "Released under the GNU GPL v3."
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def to_comment_block(text):
    words = text.split()
    return "".join(
        f"# {' '.join(words[start : start + 9])}\n" for start in range(0, len(words), 9)
    )


# Synthetic test data: (path, text, expected license, expected evidence).
LICENSE_CASES = [
    (
        "a/LICENSE",
        f"MIT License\n\nCopyright (c) 2020 Some One\n\n{STANDARD_TEXTS['MIT']}",
        "MIT",
        "a/LICENSE",
    ),
    ("a/x.py", BODY, "MIT", "a/LICENSE"),
    ("a/x.py", BODY, "MIT", "a/LICENSE"),
    ("a/deep/er/null.py", None, "MIT", "a/LICENSE"),
    ("a/empty.py", "", "MIT", "a/LICENSE"),
    ("a/license.py", "import os\n", "MIT", "a/LICENSE"),
    ("a/tools/license-check.py", "import os\n", "MIT", "a/LICENSE"),
    ("a/tools/beside.py", BODY, "MIT", "a/LICENSE"),
    ("a/docstring.py", f'"""A tool.\n\n{GPL_NOTICE}\n"""\nimport os', "GPL-3.0", "own"),
    ("a/block.c", f"/*\nA tool.\n{GPL_NOTICE}\n*/\nint x;", "GPL-3.0", "own"),
    ("a/page.php", f"<?php\n// {GPL_NOTICE}\necho 1;", "GPL-3.0", "own"),
    ("a/late.py", f"{BODY}\n{GPL_NOTICE}\n{BODY}", "GPL-3.0", "own"),
    (
        "a/either.rs",
        "// SPDX-License-Identifier: MIT OR Apache-2.0\nfn main() {}",
        "Apache-2.0",
        "own",
    ),
    ("ab/sibling.py", BODY, None, None),
    ("a/vendor/COPYING", STANDARD_TEXTS["GPL-2.0"], "GPL-2.0", "a/vendor/COPYING"),
    ("a/vendor/lib/y.c", BODY, "GPL-2.0", "a/vendor/COPYING"),
    (
        "a/vendor/own.py",
        f"#!/bin/sh\n{to_comment_block(STANDARD_TEXTS['BSD-3-Clause'])}{BODY}",
        "BSD-3-Clause",
        "own",
    ),
    ("a/private/LICENSE.md", "Ask first.", UNRECOGNISED, "own"),
    ("a/private/z.py", BODY, UNRECOGNISED, "a/private/LICENSE.md"),
    ("dual/LICENSE-MIT", STANDARD_TEXTS["MIT"], "MIT", "own"),
    ("dual/LICENSE-APACHE", STANDARD_TEXTS["Apache-2.0"], "Apache-2.0", "own"),
    ("dual/tie.rs", BODY, "Apache-2.0", "dual/LICENSE-APACHE"),
    (
        "b/end.txt",
        f"{generate_prose(2, 200_000)}\nLicensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "own",
    ),
    ("b/by.txt", f"Licensed under CC BY 4.0.\n{BODY}", "CC-BY-4.0", "own"),
    (
        "b/gpl.txt",
        f"{BODY}\nThis work is licensed under the GNU General Public License, version 3.",
        "GPL-3.0",
        "own",
    ),
    (
        "b/both.c",
        "// Copyright 2020 Acme. All rights reserved.\n// Released under the MIT Licence.",
        "MIT",
        "own",
    ),
    (
        "b/closed.c",
        f"// Copyright 2020 Acme. All rights reserved.\n{BODY}",
        ALL_RIGHTS_RESERVED,
        "own",
    ),
    ("b/heading.txt", f"Mit\n\n{BODY}", None, None),
    (
        "b/story.txt",
        "She lost her driving licence under the bridge last week.",
        None,
        None,
    ),
    (None, "SPDX-License-Identifier: MPL-2.0", "MPL-2.0", None),
    (None, None, None, None),
]


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [
        (index, path, text, "x", "y")
        for index, (path, text, _, _) in enumerate(LICENSE_CASES)
    ]
    return scan_licenses(
        table(
            spark,
            rows,
            "row long, path string, text string, license string, directory string",
        )
    )


def test_detects_declared_and_inherited_licenses(scanned):
    assert scanned.columns == [
        "row",
        "path",
        "directory",
        "license",
        "similarity",
        "evidence",
        "inherited",
    ]
    for actual, (path, _, license_id, evidence) in zip(
        scanned.orderBy("row").collect(), LICENSE_CASES, strict=True
    ):
        evidence = path if evidence == "own" else evidence
        assert (actual.path, actual.license, actual.evidence, actual.directory) == (
            path,
            license_id,
            evidence,
            "y",
        )
        assert actual.inherited == (None if license_id is None else evidence != path)


def test_detects_every_template_and_inherits_root_license(spark):
    rows = [
        (f"{license_id}/{n}/LICENSE", text, license_id)
        for license_id, texts in TEMPLATES.items()
        for n, text in enumerate(texts)
    ]
    rows += [
        ("LICENSE", STANDARD_TEXTS["ISC"], "ISC"),
        ("top.py", BODY, "ISC"),
        ("x/y.py", BODY, "ISC"),
    ]
    for row in scan_licenses(
        table(spark, rows, "path string, text string, expected string")
    ).collect():
        assert (row.license, row.similarity) == (row.expected, 1.0)


def test_detects_notice_regardless_of_line_breaks(spark):
    rows = []
    for license_id, copyright_prefix in (
        ("ISC", ""),
        (ALL_RIGHTS_RESERVED, "Copyright 2020 Acme. "),
    ):
        words = STANDARD_TEXTS[license_id].split()
        for split_at in range(1, len(words)):
            # Synthetic test data: a notice split over two comment lines, placed before or after the code.
            notice = f"# {copyright_prefix}{' '.join(words[:split_at])}\n# {' '.join(words[split_at:])}\n"
            rows += [
                (f"top{split_at}.py", f"{notice}import os", license_id),
                (f"end{split_at}.py", f"import os\n\n{notice}", license_id),
            ]
    actual = scan_licenses(
        table(spark, rows, "path string, text string, expected string")
    ).collect()
    mismatches = [
        (row.path, row.expected)
        for row in actual
        if (row.license, row.similarity) != (row.expected, 1.0)
    ]
    assert (mismatches, len(actual)) == ([], len(rows))


def test_license_files_and_header_comments_match_without_keywords(spark):
    # Synthetic test data: license terms that contain none of the usual license keywords.
    terms = "Anyone may share and change this work while the kettle is warm."
    rows = [
        ("a/LICENSE", terms),
        ("b/COPYING", f"{BODY}\n\n{terms}"),
        ("c/own.py", to_comment_block(terms) + BODY),
        ("d/own.py", f"{to_comment_block(BODY)}#\n{to_comment_block(terms)}{BODY}"),
    ]
    actual = scan_licenses(
        table(spark, rows, "path string, text string"), {**TEMPLATES, "Kettle": [terms]}
    ).collect()
    assert [(row.license, row.similarity) for row in actual] == [("Kettle", 1.0)] * 4


def test_similarity_equals_tf_idf_cosine(spark):
    files_df = table(spark, [("f", "license red red")], "path string, text string")
    actual = scan_licenses(
        files_df, {"Red": ["license red"], "Blue": ["license blue"]}
    ).first()
    common_idf = 0.405465
    rare_idf = 1.098612
    repeated_tf = 1.693147
    dot_product = common_idf**2 + repeated_tf * rare_idf**2 + rare_idf**2
    squared_norms = (common_idf**2 + 2 * rare_idf**2) * (
        common_idf**2 + (repeated_tf * rare_idf) ** 2 + rare_idf**2 + 1
    )
    assert (actual.license, actual.similarity) == (
        "Red",
        pytest.approx(dot_product / squared_norms**0.5, abs=1e-5),
    )


def test_scan_matches_brute_force_scoring_and_parent_directory_lookup(spark):
    def count_terms(text):
        words = re.findall(
            r"[^\W\d_]+|\d+(?:\.\d+)*", text.lower().replace("licenc", "licens")
        )
        return Counter([*words, *pairwise(words)])

    def vectorize(text):
        weights = {
            term: (1 + math.log(n)) * idf.get(term, 1)
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def find_best_match(segments):
        candidates = [
            (
                license_id == ALL_RIGHTS_RESERVED,
                -round(
                    sum(
                        weight * template.get(term, 0)
                        for term, weight in vector.items()
                    ),
                    9,
                ),
                license_id,
            )
            for vector in map(vectorize, segments)
            for license_id, template in template_vectors
            if len(vector.keys() & template.keys()) > 1
        ]
        return min(
            (candidate for candidate in candidates if -candidate[1] >= 0.7),
            default=[None],
        )[-1]

    def perturb_template(text):
        """Return a synthetic template excerpt with words randomly replaced, longer words more often."""
        words = text.replace("copyright", "").split()[rng.randrange(2) :][:18]
        return " ".join(
            "zork" if rng.random() < len(word) / 50 else word for word in words
        )[:150]

    doc_frequencies = Counter(
        term
        for texts in TEMPLATES.values()
        for term in set().union(*map(count_terms, texts))
    )
    idf = {
        term: math.log((len(TEMPLATES) + 1) / n) for term, n in doc_frequencies.items()
    }
    template_vectors = [
        (license_id, vectorize(text))
        for license_id, texts in TEMPLATES.items()
        for text in texts
    ]
    rng = random.Random(0)
    template_texts = [text for texts in TEMPLATES.values() for text in texts]
    files = {}
    declared_licenses = {}
    for index in range(300):
        path = "/".join(
            [
                *rng.choices("xyz", k=rng.randrange(1, 4)),
                "LICENSE" if index < 15 else f"{index}.txt",
            ]
        )
        lines = [
            generate_prose(index, 6),
            perturb_template(rng.choice(template_texts)),
            generate_prose(index, 1),
        ]
        text = files[path] = "".join(
            line + rng.choice(["\n", "\n\n"]) for line in lines
        )
        declared_licenses[path] = find_best_match(
            [*text.split("\n"), *text.split("\n\n"), text * (index < 15)]
        )

    expected = []
    for path in files:
        evidence = path if declared_licenses[path] else None
        directory = path
        while not evidence and (directory := posixpath.dirname(directory)):
            evidence = (
                f"{directory}/LICENSE" if f"{directory}/LICENSE" in files else None
            )
        expected.append(
            (path, evidence and (declared_licenses[evidence] or UNRECOGNISED), evidence)
        )
    result_df = scan_licenses(
        table(spark, files.items(), "path string, text string")
    ).select("path", "license", "evidence")
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)
    assert 60 < sum(map(bool, declared_licenses.values())) < 240


def test_empty_table(spark):
    assert scan_licenses(table(spark, [], "path string, text string")).collect() == []
