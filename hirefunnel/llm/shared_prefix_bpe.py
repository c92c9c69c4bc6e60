"""Byte-pair encoding that computes shared word prefixes once.

The last token of a prefix's encoding determines the rest: it is the one token
that ends the prefix and may follow the last token of what comes before it. The
distinct words of a batch are walked as a trie, depth first, and each node's
last token is found from the nodes above it, so words with a common beginning
share its encoding. Walking the words in sorted order visits the trie's nodes
in that order without storing them.

Encoding equals a byte-level BPE tokenizer file's own, special tokens in the
text included; decoding concatenates the tokens' bytes. Defined cases: null is
encoded as the empty text, which has no tokens; repeated rows are returned as
often as they occur.
"""

import hashlib
import json
from functools import lru_cache

import numpy as np
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirefunnel.llm.common import map_batches
from hirefunnel.llm.word_pieces import byte_characters

# The split pattern of byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHE_WORDS = 400_000  # about 100 MB a worker; each is encoded once as long as it stays
CACHE_PAIRS = 1_000_000
ENCODED = "doc_id long, ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string"


def load_tokenizer(path: str) -> dict:
    """The parts of a byte-level BPE tokenizer file that encoding needs."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in content["model"]["merges"]]
    return {"vocabulary": content["model"]["vocab"], "merges": merges, "special": special}


class PrefixEncoder:
    """Encodes words from the last tokens of their prefixes."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], special: dict[str, int]):
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        spell = lambda token: bytes(byte_of[c] for c in token)
        self.special = special
        self.ids = {spell(t): i for t, i in vocabulary.items() if t not in special}
        self.bytes = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in special.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}  # token: left half, right half, rank of the merge
        for rank, (a, b) in enumerate(merges):
            pair = self.ids[spell(a)], self.ids[spell(b)]
            self.rank[pair] = rank
            self.parts.setdefault(self.ids[spell(a + b)], (*pair, rank))
        self.size = {i: len(t) for i, t in self.bytes.items()}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.build_automaton()

    def build_automaton(self) -> None:
        """States for the longest text ending that begins a token, each with the tokens that end there.

        Only tokens that their own bytes are encoded as are listed: no other
        can occur in an encoding.
        """
        self.step: dict[int, int] = {}  # state * 256 + byte: next state
        token_at: dict[int, int] = {}
        levels: list[list[tuple[int, int, int]]] = [[]]  # by depth: parent, byte, state
        states = 1
        for token, i in self.ids.items():
            at = 0
            for depth, byte in enumerate(token):
                key = at << 8 | byte
                if key not in self.step:
                    self.step[key] = states
                    if depth == len(levels):
                        levels.append([])
                    levels[depth].append((at, byte, states))
                    states += 1
                at = self.step[key]
            if i not in self.parts or not self.adjacent(*self.parts[i][:2]):
                token_at[at] = i
        self.shorter = [0] * states  # state of the next shorter ending
        self.endings: list[tuple[tuple[int, int], ...]] = [()] * states  # (size, token), longest first
        for depth, level in enumerate(levels, 1):
            for parent, byte, state in level:
                at = self.shorter[parent]
                while at and at << 8 | byte not in self.step:
                    at = self.shorter[at]
                if parent:
                    self.shorter[state] = self.step.get(at << 8 | byte, 0)
                rest = self.endings[self.shorter[state]]
                self.endings[state] = ((depth, token_at[state]), *rest) if state in token_at else rest

    def adjacent(self, left: int, right: int) -> bool:
        """Whether ``left`` and ``right`` stay two tokens when their bytes are encoded together.

        Both tokens are taken apart again, latest merge first. They stay apart
        unless a merge across the border would have come before the merge that
        closed one of the two pieces beside it.
        """
        last = len(self.rank)
        from_left = False  # which side the last undone merge belongs to
        while True:
            across = self.rank.get((left, right))
            # Of equal merges the one further left is made first.
            if across is not None and (across < last or across == last and not from_left):
                return False
            left_parts, right_parts = self.parts.get(left), self.parts.get(right)
            if left_parts is None and right_parts is None:
                return True
            if right_parts is None or left_parts is not None and left_parts[2] > right_parts[2]:
                last, left, from_left = left_parts[2], left_parts[1], True
            else:
                last, right, from_left = right_parts[2], right_parts[0], False

    def encode_words(self, words: list[bytes]) -> dict[bytes, list[int]]:
        """The token ids of each word; the list may hold any words, in any order."""
        if len(self.pairs) > CACHE_PAIRS:
            self.pairs.clear()
        out: dict[bytes, list[int]] = {}
        step, shorter, endings, pairs, size_of = self.step, self.shorter, self.endings, self.pairs, self.size
        tokens, states, above = [0], [0], b""  # by prefix length: its last token and its state
        for word in sorted(words):
            shared = 0
            for a, b in zip(word, above):
                if a != b:
                    break
                shared += 1
            del tokens[shared + 1 :], states[shared + 1 :]
            state = states[shared]
            for end in range(shared + 1, len(word) + 1):
                byte = word[end - 1]
                while (state << 8 | byte) not in step:
                    state = shorter[state]
                state = step[state << 8 | byte]
                for size, token in endings[state]:
                    if size == end:
                        break
                    pair = tokens[end - size], token
                    apart = pairs.get(pair)
                    if apart is None:
                        apart = pairs[pair] = self.adjacent(*pair)
                    if apart:
                        break
                tokens.append(token)
                states.append(state)
            above, end, found = word, len(word), []
            while end:
                found.append(tokens[end])
                end -= size_of[tokens[end]]
            out[word] = found[::-1]
        return out


@lru_cache(maxsize=1)
def worker_encoder(tokenizer: Broadcast) -> PrefixEncoder:
    """The encoder of this Python worker, kept for its later tasks."""
    return PrefixEncoder(**tokenizer.value)


def encode_documents(docs: DataFrame, tokenizer: dict, id_col="doc_id", text_col="text", with_ids=True) -> DataFrame:
    """Per document: token ids, their number and digest, and the digest of the text decoded from them.

    ``tokenizer`` comes from ``load_tokenizer``; it is a vocabulary of bounded
    size and is broadcast. With ``with_ids`` false, ``ids`` is null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def start():
        encoder = worker_encoder(shared)
        split = regex.compile(PATTERN).findall
        marks = regex.compile("(" + "|".join(map(regex.escape, sorted(encoder.special, key=len, reverse=True))) + ")") if encoder.special else None
        known = {text: (1, str(i), encoder.bytes[i]) for text, i in encoder.special.items()}

        def pieces(text: str) -> list[str]:
            if marks is None or not marks.search(text):
                return split(text)
            return [w for part in marks.split(text) for w in ([part] if part in encoder.special else split(part))]

        def per_batch(rows: dict) -> dict:
            if len(known) > CACHE_WORDS:
                for word in [w for w in known if w not in encoder.special]:
                    del known[word]
            split_texts = [pieces(text or "") for text in rows["text"]]
            new = {w.encode("utf-8", "replace"): w for w in set().union(*split_texts).difference(known)}
            for data, ids in encoder.encode_words(list(new)).items():
                known[new[data]] = len(ids), ",".join(map(str, ids)), b"".join(map(encoder.bytes.__getitem__, ids))
            out = {"doc_id": rows["doc_id"], "ids": [], "n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
            for words in split_texts:
                found = [known[w] for w in words]
                decoded = b"".join([f[2] for f in found]).decode("utf-8", "replace")
                ids = ",".join([f[1] for f in found])
                out["ids"].append(np.fromstring(ids, np.int32, sep=",") if with_ids else None)
                out["n_tokens"].append(sum([f[0] for f in found]))
                out["ids_sha256"].append(hashlib.sha256(ids.encode()).hexdigest())
                out["decoded_sha256"].append(hashlib.sha256(decoded.encode()).hexdigest())
            return out

        return per_batch

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(narrow, start, ENCODED)
