import re

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import example, given, settings
from hypothesis import strategies as st

from ringtally.llm.word_spans import WordSpans

TEXTS = st.lists(
    st.text(st.characters(codec="utf-8") | st.sampled_from(" \t\n\r\x08\x0e\x1cab"))
)


@settings(deadline=None, database=None)
@given(TEXTS)
@example(["", ""])
@example(
    [" ".join(f"{n}é€😀{n * 7919:040}"[: n % 41] for n in range(40_000)), "x" * 300]
)
def test_words_and_hashes_match_regex_split_and_xxhash(texts):
    words_per_text = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    expected_words = [word for words in words_per_text for word in words]

    spans = WordSpans.of(pa.array(["before", *texts, "after"]).slice(1, len(texts)))

    assert np.diff(spans.offsets).tolist() == [len(words) for words in words_per_text]
    assert spans.take(np.arange(len(expected_words))).to_pylist() == expected_words
    expected_hashes = [
        xxhash.xxh3_64_intdigest(word.encode()) for word in expected_words
    ]
    assert spans.hashes().view(np.uint64).tolist() == expected_hashes
