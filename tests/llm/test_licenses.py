"""Tests comparing the license scan with a brute-force phrase search, and the expression parser with Python's."""

import random
import re

import pytest

from quadrille.llm.license_expressions import RESTRICTION, evaluate, to_postfix, tokens
from quadrille.llm.licenses import NOTICES, SPDX_TAG, scan_licenses
from tests.llm.brute_force import tokenize_notice, reference_mentions
from tests.llm.texts import (
    DOC_SCHEMA,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.support import frame, collect_tuples


class ComposableRestriction(float):
    """A restriction score that overloads ``|`` and ``&``, which have the same relative precedence as OR and AND."""

    def __or__(self, other):
        return min(self, other)

    def __and__(self, other):
        return max(self, other)


def random_expression(rng: random.Random, depth: int) -> str:
    if not depth or rng.random() < 0.2:
        return rng.choice(["mit", "gpl", "lgpl", "cc0"])
    expression = f"{random_expression(rng, depth - 1)} {rng.choice(['and', 'or'])} {random_expression(rng, depth - 1)}"
    return rng.choice([expression, f"({expression})"])


def test_operator_precedence_and_parentheses_match_python():
    rng = random.Random(0)
    restrictions = {
        label: ComposableRestriction(value) for label, value in RESTRICTION.items()
    }
    for _ in range(500):
        text = random_expression(rng, 4)
        terms = evaluate(to_postfix(tokens(text)))
        assert terms.restriction == eval(
            text.replace("and", "&").replace("or", "|"), {}, restrictions
        )
        assert evaluate(to_postfix(tokens(terms.expression.lower()))) == terms


@pytest.mark.parametrize(
    "text",
    ["", "or", "mit or", "(mit", "mit and ()", "mit or and gpl", "mit or or.", "*"],
)
def test_rejects_incomplete_expressions(text):
    with pytest.raises(ValueError):
        to_postfix(tokens(text))


def test_evaluates_spdx_tags_and_license_notices(spark):
    cases = {
        "/* SPDX-License-Identifier: GPL-2.0-only OR MIT */": (
            ["gpl-2", "mit"],
            "gpl-2 OR mit",
            0.2,
        ),
        "é SPDX-License-Identifier: (MIT OR GPL-3.0+) AND CC-BY-NC-4.0\nor MIT": (
            ["cc-by-nc", "gpl-3", "mit"],
            "(mit OR gpl-3) AND cc-by-nc",
            0.8,
        ),
        "SPDX-License-Identifier: MIT OR CC-BY-NC-4.0": (
            ["cc-by-nc", "mit"],
            "mit OR cc-by-nc",
            0.2,
        ),
        "SPDX-License-Identifier: GPL-2.0 WITH Classpath-exception-2.0.": (
            ["classpath-exception-2", "gpl-2"],
            "gpl-2 WITH classpath-exception-2",
            0.4,
        ),
        "SPDX-License-Identifier: (MIT": (["malformed-tag"], "malformed-tag", 0.9),
        "SPDX-License-Identifier": (["malformed-tag"], "malformed-tag", 0.9),
        "The MIT License or, at your option, the GNU General Public License.": (
            ["gpl", "mit"],
            "mit OR gpl",
            0.2,
        ),
        "Code under the MIT license. Pictures: CC BY-SA.": (
            ["cc-by-sa", "mit"],
            "cc-by-sa AND mit",
            0.6,
        ),
        "All rights reserved. BSD license.": (
            ["all-rights-reserved", "bsd"],
            "bsd",
            0.2,
        ),
        "All rights\nreserved": (["all-rights-reserved"], "all-rights-reserved", 1.0),
        "They submit licenses, acc by nc.": ([], None, 0.0),
    }
    actual = collect_tuples(
        scan_licenses(documents(spark, cases)).select(
            "labels", "expression", "restriction"
        )
    )
    assert actual == list(cases.values())


def test_preserves_license_conditions_across_spelling_and_url_variants(spark):
    cases = {
        "Creative Commons Attribution-Non-Commercial 3.0": ("cc-by-nc", 0.8),
        "Creative Commons Attribution-NoDerivs 3.0": ("cc-by-nd", 0.8),
        "Creative Commons Attribution-Share Alike 3.0": ("cc-by-sa", 0.6),
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": (
            "cc-by-nc-sa",
            0.8,
        ),
        '<a href="https://creativecommons.org/licenses/by-nc-nd/4.0/">': (
            "cc-by-nc-nd",
            0.8,
        ),
        "https://creativecommons.org/licenses/by/4.0/": ("cc-by", 0.2),
        "See http://www.apache.org/licenses/LICENSE-2.0": ("apache-2", 0.2),
        "The MIT Licence or the GNU General Public Licence": ("mit OR gpl", 0.2),
        "I was put in cc by mistake.": (None, 0.0),
    }
    assert collect_tuples(
        scan_licenses(documents(spark, cases)).select("expression", "restriction")
    ) == list(cases.values())


def test_mentions_match_brute_force_search(spark):
    rng = random.Random(0)
    fragments = [*NOTICES, SPDX_TAG, "CC BY", "cc", "or", "É", "😀", "2", "(", "MIT"]
    separators = [" "] * 6 + ["", "_", ",\n", "\u00a0", "\x00"]
    texts = [
        re.sub(
            " ", lambda _: rng.choice(separators), " ".join(rng.choices(fragments, k=n))
        )
        for n in range(80)
    ]
    rows = make_edge_case_rows() + [
        (n, text, "en", "web") for n, text in enumerate(texts)
    ]
    actual = scan_licenses(
        with_clashing_columns(frame(spark, rows, DOC_SCHEMA))
    ).collect()
    assert [
        (row.doc_id, row.n_words, sorted(map(tuple, row.mentions))) for row in actual
    ] == [
        (
            doc_id,
            len(tokenize_notice(text)),
            reference_mentions(text, [*NOTICES, SPDX_TAG]),
        )
        for doc_id, text, *_ in rows
    ]


def test_custom_notices_and_empty_input(spark):
    notices = {"tous droits réservés": "mine"}
    assert scan_licenses(
        documents(spark, ["Tous droits réservés!"]), notices
    ).first().labels == ["mine"]
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="lower-case"):
        scan_licenses(documents(spark, []), {"MIT License": "mit"})
