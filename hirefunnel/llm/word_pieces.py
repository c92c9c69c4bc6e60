"""Token counts by greedy word pieces, without building the pieces.

A word is cut into the longest vocabulary entry at its start, then the longest
continuation entry, and so on. The automaton reads each character once: every
trie node knows how many pieces are complete when its path can't go on, and
the node where matching then resumes (its failure link). A word that can't be
covered counts as one unknown token.

Words are runs of letters and digits; each other visible character is a word
of its own. Defined cases: null and empty texts have no words and no tokens;
repeated rows are returned as often as they occur.
"""

import json
import re
from collections import deque
from functools import lru_cache

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirefunnel.llm.common import map_batches

WORD = re.compile(r"[^\W_]+|[^\w\s]|_")
START = "Ġ"  # marks a word's start in byte-level vocabularies
CACHE_WORDS = 200_000
COUNTS = "doc_id long, n_words long, n_tokens long, n_unknown long"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the other bytes for
    U+0100 onward in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(others)) for b in range(256)]


def load_pieces(path: str) -> tuple[list[str], list[str]]:
    """Word-initial and continuation pieces of a byte-level vocabulary file."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    return [t[1:] for t in vocabulary if t.startswith(START) and len(t) > 1], [t for t in vocabulary if START not in t]


class PieceCounter:
    """Counts greedy longest-match pieces in time linear in the word's length."""

    def __init__(self, initial: list[str], continuing: list[str]):
        self.next: list[dict[str, int]] = [{}, {}]  # node 0: word start, node 1: after a piece
        ends: set[int] = set()
        for root, pieces in ((0, initial), (1, continuing)):
            for piece in pieces:
                node = root
                for c in piece:
                    if c not in self.next[node]:
                        self.next[node][c] = len(self.next)
                        self.next.append({})
                    node = self.next[node][c]
                ends.add(node)
        self.resume: list[int] = [-1] * len(self.next)  # -1: nothing can match from here
        self.popped = [0] * len(self.next)
        queue = deque([0, 1])
        while queue:
            parent = queue.popleft()
            for c, node in self.next[parent].items():
                queue.append(node)
                if node in ends:
                    self.resume[node], self.popped[node] = 1, 1
                    continue
                at, done = self.resume[parent], self.popped[parent]
                while at >= 0 and c not in self.next[at]:
                    done += self.popped[at]
                    at = self.resume[at]
                if at >= 0:
                    self.resume[node], self.popped[node] = self.next[at][c], done

    def count(self, word: str) -> int:
        """Number of pieces, or 0 if they can't cover the word."""
        at, done = 0, 0
        for c in word:
            while c not in self.next[at]:
                done += self.popped[at]
                at = self.resume[at]
                if at < 0:
                    return 0
            at = self.next[at][c]
        while at != 1:
            done += self.popped[at]
            at = self.resume[at]
            if at < 0:
                return 0
        return done


@lru_cache(maxsize=1)
def worker_counter(pieces: Broadcast) -> PieceCounter:
    """The automaton of this Python worker, kept for its later tasks."""
    return PieceCounter(*pieces.value)


def count_tokens(docs: DataFrame, initial: list[str], continuing: list[str], id_col="doc_id", text_col="text") -> DataFrame:
    """Per document: words, word-piece tokens (an unknown word is one) and unknown words.

    The pieces are spelled in byte characters. They are a tokenizer's
    vocabulary, tens of thousands of short strings, so they are broadcast whole.
    """
    pieces = docs.sparkSession.sparkContext.broadcast((initial, continuing))
    letters = dict(enumerate(byte_characters()))

    def start():
        counter, known = worker_counter(pieces), {}

        def per_batch(rows: dict) -> dict:
            if len(known) > CACHE_WORDS:
                known.clear()
            out = {"doc_id": rows["doc_id"], "n_words": [], "n_tokens": [], "n_unknown": []}
            for text in rows["text"]:
                words = WORD.findall(text or "")
                for word in set(words).difference(known):
                    known[word] = counter.count(word.encode("utf-8", "replace").decode("latin-1").translate(letters))
                counts = [known[w] for w in words]
                unknown = counts.count(0)
                out["n_words"].append(len(words))
                out["n_tokens"].append(sum(counts) + unknown)
                out["n_unknown"].append(unknown)
            return out

        return per_batch

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(narrow, start, COUNTS)
