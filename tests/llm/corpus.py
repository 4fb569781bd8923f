"""A small made-up corpus with odd rows: nulls, empty and white-space texts, copies, repeated rows, a long text."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_rows(seed: int = 1, n: int = 120) -> list[tuple]:
    rng = random.Random(seed)
    words = {"en": ["the", "and", "thing", "house", "were", "which", "with"], "fr": ["le", "où", "être", "maison", "qui", "avec", "très"]}
    passage = "\n".join(" ".join(rng.choice(words["en"]) + str(rng.randrange(50)) for _ in range(12)) for _ in range(60))
    rows = []
    for i in range(n):
        lang = "en" if i % 3 else "fr"
        lines = [" ".join(rng.choice(words[lang]) + rng.choice(["", "", "s", "X"]) for _ in range(rng.randrange(1, 15))) for _ in range(rng.randrange(1, 8))]
        if i % 6 == 0:
            lines.insert(len(lines) // 2, passage)
        text = "\n".join(lines)
        rows.append((i, text, lang, f"s{i % 4}", len(text)))
    rows += [(n, rows[5][1], "en", "s1", 0), (n + 1, None, None, None, None), (n + 2, "", "en", "s1", 0), (n + 3, " \t\n ", None, "s2", 4)]
    rows += [(n + 4, "na " * 40_000, "en", "s2", 120_000), (None, rows[7][1], "fr", None, 3), rows[8], (n + 5, "\x1c é\r\n\x85 ok", "fr", "s0", 9)]
    return rows
