"""Words are counted on the bytes of whole batches, as the word pattern finds them."""

import re

import pyarrow as pa

from swellgrid.llm.mixing import count_words


def test_words_are_counted_as_the_pattern_finds_them():
    # Texts made up for the test: ends without space, other white space, no words, nulls.
    texts = ["a b", "b", None, "", " \t\n", "é\u0085ü \x0bx\x0c\ry", "\x1c\x08 \x0e", "end ", "no break 😀"]
    wanted = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    assert count_words(pa.array(texts)).tolist() == wanted
    assert count_words(pa.array(texts).slice(5)).tolist() == wanted[5:]
    assert count_words(pa.array([None, ""], pa.string())).tolist() == [0, 0]
