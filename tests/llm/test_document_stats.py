import re

import pyarrow as pa

from productgraph.llm.document_stats import statistics
from productgraph.llm.text_blocks import blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str) -> tuple[int, ...]:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_counts_match_a_plain_count(odd_texts):
    texts = [t for _, t in odd_texts if len(t or "") < 20_000] + ["a b c d e f g h " * 3 + "i", "# * $ |x| <b>\n# * $ |x| <b>"]
    for block_bytes in (1, 1 << 20):
        found = []
        for block in blocks(pa.array(texts), block_bytes):
            counts, rates = statistics(block)
            assert len(rates) == block.n
            found += list(zip(*(x.tolist() for x in counts.values())))
        assert found == [plain_counts(t or "") for t in texts]


def test_no_texts():
    assert list(blocks(pa.array([], pa.string()))) == []
