import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from clickpulse.llm import source_divergence
from tests.llm.rows import ODD, documents, prose


def brute_force(rows):
    groups, documents_with = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        groups[lang or "", source or ""].update(terms)
        documents_with[lang or ""].update(set(terms))
    out = set()
    for lang, with_term in documents_with.items():
        kept = [t for t, n in with_term.items() if n >= 3]
        sources = {s: c for (l, s), c in groups.items() if l == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        whole = shares(sum(sources.values(), Counter()))
        p = {s: shares(c) for s, c in sources.items()}
        distance = lambda a, b: (a - b) ** 2 // b
        for s in sources:
            pair = [(sum(distance(p[s][t], p[o][t]) for t in kept), o) for o in sources if o != s]
            term = [(distance(p[s][t], whole[t]), t) for t in kept if sources[s][t] and p[s][t] > whole[t]]
            for part, items in (("pair", pair), ("term", term)):
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(items, 1) if part == "pair" or rank <= 200}
    return out


def test_divergence_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "COUNTED_BYTES", 3000)
    draw = random.Random(3)
    # Terms of all lengths around the edges of the packed words, some sharing their first 16 bytes.
    words = ["ab" * (n // 2) + "c" * (n % 2) + draw.choice(["", "x", "É", "日本"]) for n in range(1, 40) for _ in range(12)]
    rows = []
    for i in range(400):
        text = " ".join(draw.choice(words).title() + draw.choice(["", "1", "-Q"]) for _ in range(draw.randrange(60)))
        rows.append((i, text, draw.choice(["en", "de", None]), "hot" if i % 3 else f"s{draw.randrange(6)}"))
    rows += [(500, "lonely words here", "xx", "a"), (501, None, "xx", "b"), (502, "é" * 5000 + " " + prose(1, 3000), "en", "hot")]
    rows += [r for r in ODD]
    got = source_divergence.divergence(documents(spark, rows)).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == brute_force(rows)
    assert source_divergence.divergence(documents(spark, rows).where(F.lit(False))).count() == 0


def test_radix_order_is_stable():
    draw = np.random.default_rng(1)
    high, low = draw.integers(0, 3, 5000).astype(np.uint64) << np.uint64(50), draw.integers(0, 2**63, 5000).astype(np.uint64) >> np.uint64(55)
    assert (source_divergence.radix_order([high, low]) == np.lexsort((low, high))).all()
