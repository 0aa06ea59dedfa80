import re
from itertools import chain

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from weirhouse.llm.words import tokenize

TEXTS = st.lists(
    st.text("aab\0é😀\x1c\u00a0 \t\n\v", max_size=60), min_size=1, max_size=8
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_hashes_match_iff_words_are_equal(texts):
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    tokens = tokenize(pa.array(["cut off", *texts])[1:])
    all_words = list(chain(*expected))
    assert np.diff(tokens.bounds).tolist() == list(map(len, expected))
    assert tokens.byte_lengths.tolist() == [len(word.encode()) for word in all_words]
    assert (
        len(set(zip(all_words, tokens.hashes)))
        == len(set(all_words))
        == len(set(tokens.hashes))
    )
