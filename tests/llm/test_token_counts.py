import os

from tokenizers import Tokenizer

from clickpulse.llm import token_counts
from tests.llm.rows import ODD, documents, prose


def test_counts_equal_one_pass_of_the_library(spark):
    texts = [
        prose(1, 30_000),  # longer than several pieces
        "x" * 100_000,  # no place to cut
        "a 　 b  \n\n c\x1c d " * 8000,  # runs of mixed white space
        "word<|endoftext|> <|endoftext|>" * 2000,
        "日本語のとても長い文章。" * 5000,
        "don't   stop 12345  !!! \t",
    ]
    rows = [(i, t, "en", "a") for i, t in enumerate(texts)]
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE))
    got = token_counts.token_counts(documents(spark, rows + ODD)).collect()
    assert len(got) == len(rows) + len(ODD)
    by_id = {r.doc_id: r for r in got}
    for i, text, *_ in rows + ODD:
        want = len(model.encode(text or "", add_special_tokens=False))
        assert (by_id[i].n_tokens, by_id[i].n_bytes) == (want, len((text or "").encode()))
        assert by_id[i].over_limit == (want > 1024)
    assert token_counts.token_counts(documents(spark, [])).count() == 0


def test_pieces_are_bounded_and_whole():
    text = prose(2, 5000)
    cut = list(token_counts.pieces(text, 1000))
    assert "".join(cut) == text and max(map(len, cut)) < 1020 and len(cut) > 30
    assert list(token_counts.pieces("", 10)) == [""]
