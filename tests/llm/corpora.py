"""Small test corpora and brute-force reference implementations. All text, including junk and notices, is synthetic."""

import random
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from hashlib import sha256
from itertools import batched, combinations, groupby

from tokenizers import Tokenizer

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ne",
    "su",
    "tor",
    "ven",
    "ård",
    "éa",
    "ish",
    "ul",
    "pra",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "two  words",
    "Two\nwords",
    "no\u00a0break and\u3000wide \u0085next\u2028line  \u2003 end",
    "Ärger ärger İstanbul ΟΔΟΣ. e\u0301 \u0301x 😀😀 漢字かな。 𝒳",
    "\x00nul\x00 \x1c\x1f \x7f tail \n",
    "it's we'll 'tis ''s don't.'t 12,345.6 a.b,c",
    "<|endoftext|> a <|endoftext|><|startoftext|>b  <|endoftext|>  <|ENDOFTEXT|> <|end",
    "x" * 3000,
    "la " * 400,
]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate ``num_words`` synthetic words with skewed frequencies, formatted as a few sentences per line."""
    parts = []
    for i in range(num_words):
        word = "".join(rng.choices(SYLLABLES, k=rng.choice([1, 1, 2, 3, 5])))
        parts.append(
            word
            + (
                "."
                if i == num_words - 1
                else rng.choices([" ", ", ", ". ", ".\n"], [30, 3, 3, 1])[0]
            )
        )
    return "".join(parts)


def make_near_duplicate(rng: random.Random, text: str, num_edits: int) -> str:
    """Return a near-duplicate of ``text`` with random words replaced, deleted or repeated."""
    parts = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(parts))
        parts[index : index + 1] = rng.choice(
            [[f"new{rng.randrange(50)}"], [], [parts[index]] * 2]
        )
    return " ".join(parts)


def generate_texts_with_duplicates(seed: int) -> list[str | None]:
    """Generate edge cases, unrelated texts, exact and near-duplicates, a chain of edits, and widely shared passages."""
    rng = random.Random(seed)
    texts = [generate_text(rng, rng.randrange(1, 300)) for _ in range(60)]
    passages = [
        generate_text(rng, num_words) for num_words in (20, 30, 34, 35, 36, 60, 90)
    ]
    texts += [
        f"{generate_text(rng, 15)} {rng.choice(passages)}\n{rng.choice(passages)} {generate_text(rng, 9)}"
        for _ in range(60)
    ]
    base_text = generate_text(rng, 150)
    texts += [make_near_duplicate(rng, base_text, rng.randrange(5)) for _ in range(90)]
    texts.append(generate_text(rng, 120))
    for _ in range(15):
        texts.append(make_near_duplicate(rng, texts[-1], 2))
    repeated_passage = generate_text(rng, 50)
    long_text = generate_text(rng, 20_000)
    texts += [
        f"{repeated_passage} {generate_text(rng, 5)} {repeated_passage}",
        long_text,
        make_near_duplicate(rng, long_text, 40),
    ]
    texts += [
        texts[3].upper(),
        texts[4].replace(" ", "\t"),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:4],
    ]
    rng.shuffle(texts)
    return texts


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_repeated_positions(
    sequences: Sequence[Sequence], window_size: int
) -> list[list[bool]]:
    """Return a mask per hashable sequence marking elements in any window that occurs more than once overall."""
    window_counts = Counter(
        seq[start : start + window_size]
        for seq in sequences
        for start in range(len(seq) - window_size + 1)
    )
    masks = []
    for seq in sequences:
        masks.append([False] * len(seq))
        for start in range(len(seq) - window_size + 1):
            if window_counts[seq[start : start + window_size]] > 1:
                masks[-1][start : start + window_size] = [True] * window_size
    return masks


def true_runs(mask: Sequence[bool]) -> list[tuple[int, int]]:
    groups = [
        list(group)
        for value, group in groupby(range(len(mask)), mask.__getitem__)
        if value
    ]
    return [(group[0], group[-1] + 1) for group in groups]


def build_shingle_set(text, shingle_size):
    tokens = tuple(words((text or "").encode().lower().decode()))
    return {
        tokens[start : start + shingle_size]
        for start in range(max(len(tokens) - shingle_size, 0) + 1)
        if tokens
    }


def brute_force_jaccard_join(texts, shingle_size, threshold_pct):
    shingle_sets = [build_shingle_set(text, shingle_size) for text in texts]
    components, degrees = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for left, right in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            degrees[left] += 1
            degrees[right] += 1
            min_id, max_id = sorted((components[left], components[right]))
            if min_id != max_id:
                components = [
                    min_id if component == max_id else component
                    for component in components
                ]
    return list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), components, degrees)
    )


def encode_with_reference_tokenizer(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(row: Sequence) -> str:
    return digest(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        ]
    )


def build_merkle_proofs(
    leaves: list[str], fan_out: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Build a Merkle tree bottom-up and return its root and each leaf's proof (left and right siblings per level)."""
    proofs, indices, level = [[] for _ in leaves], range(len(leaves)), leaves
    while len(level) > 1:
        sibling_groups = list(batched(level, fan_out))
        for proof, index in zip(proofs, indices):
            siblings, offset = sibling_groups[index // fan_out], index % fan_out
            proof.append(("".join(siblings[:offset]), "".join(siblings[offset + 1 :])))
        indices, level = [index // fan_out for index in indices], [
            digest(*siblings) for siblings in sibling_groups
        ]
    return level[0], proofs


def build_expected_manifest(rows: Sequence[tuple], fan_out: int = 8) -> list[tuple]:
    """Return each ``(id, source, language, length, text)`` row with its leaf digest, subtree root, root and proof."""
    languages = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_digest(row))
    )
    groups = [[row for row in sorted_rows if row[2] == lang] for lang in languages]
    subtrees = [
        build_merkle_proofs(list(map(leaf_digest, group)), fan_out) for group in groups
    ]
    root, subroot_proofs = build_merkle_proofs(
        [subroot for subroot, _ in subtrees], fan_out
    )
    return [
        (row, leaf_digest(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def count_phrases(rows: Sequence[tuple], max_words: int) -> Counter:
    """Count word n-grams per language in ``(language, text)`` rows. The empty n-gram holds the total word count."""
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            tokens = tuple(re.findall(r"[^\x20\x09]+", segment))
            for start in range(len(tokens)):
                ends = range(start, min(start + max_words, len(tokens)) + 1)
                counts.update(
                    ("und" if lang is None else lang, tokens[start:end]) for end in ends
                )
    return counts


def rank_collocations(
    rows, min_count=10, max_words=3, subsumption_pct=50, top_k=2000
) -> list[tuple]:
    counts = count_phrases(rows, max_words)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, ngram[start:end])
        for (lang, ngram), count in candidates.items()
        for start, end in combinations(range(len(ngram) + 1), 2)
        if end - start < len(ngram)
        and 100 * count >= subsumption_pct * counts[lang, ngram[start:end]]
    }
    scored_by_lang = defaultdict(list)
    for (lang, ngram), count in candidates.items():
        split_counts = [
            (counts[lang, ngram[:k]], counts[lang, ngram[k:]])
            for k in range(1, len(ngram))
        ]
        score, _, split = min(
            (10**6 * count * count // (split[0] * split[1]), k, split)
            for k, split in enumerate(split_counts)
        )
        if (lang, ngram) not in subsumed:
            scored_by_lang[lang].append(
                (" ".join(ngram), count, *split, counts[lang, ()], score)
            )
    return [
        (lang, rank, *row)
        for lang, phrases in scored_by_lang.items()
        for rank, row in enumerate(
            sorted(phrases, key=lambda row: (-row[-1], -row[1], row[0].encode()))[
                :top_k
            ],
            start=1,
        )
    ]


def find_benchmark_hits(
    texts, benchmark_items: Sequence[tuple], window_size: int
) -> list[tuple[list[bool], list[str]]]:
    """For each text, return a mask of the words covered by a benchmark n-gram and the sorted ids of matching items."""

    def tokenize(text: str | None) -> tuple:
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                (text or "").encode().lower().decode(),
            )
        )

    ngram_index, results = defaultdict(set), []
    for item_id, text in benchmark_items:
        tokens = tokenize(text)
        for start in range(max(len(tokens) - window_size, 0) + 1):
            ngram_index[tokens[start : start + window_size]].add(item_id)
    for tokens in map(tokenize, texts):
        mask, matched_ids = [False] * len(tokens), set()
        for start in range(len(tokens)):
            for end in range(start + 1, min(start + window_size, len(tokens)) + 1):
                if tokens[start:end] in ngram_index:
                    mask[start:end] = [True] * (end - start)
                    matched_ids |= ngram_index[tokens[start:end]]
        results.append((mask, sorted(map(str, matched_ids - {None}))))
    return results
