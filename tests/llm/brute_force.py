"""Plain Python reference implementations of the corpus operators, for small test inputs."""

import hashlib
import math
import os
import re
import unicodedata
import zlib
from collections import Counter, defaultdict
from itertools import combinations, cycle

import numpy as np
import sentencepiece
import tokenizers
from xxhash import xxh64_intdigest


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(rows) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text, *_ in rows]
    components = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for a, b in combinations(components, 2):
        if (a ^ b).bit_count() <= 3:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    docs_with_id = [
        (row[0], fingerprint)
        for row, fingerprint in zip(rows, fingerprints)
        if row[0] is not None
    ]
    return [
        (
            row[0],
            signed(fingerprint),
            min(
                (
                    doc_id
                    for doc_id, other in docs_with_id
                    if other in components[fingerprint]
                ),
                default=None,
            ),
        )
        for row, fingerprint in zip(rows, fingerprints)
    ]


def load_reference_encoder(name: str):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def reference_tiles(pattern: list, text: list, min_match: int) -> list[tuple]:
    pattern, text, tiles = list(pattern), list(text), []
    while True:
        best = (0, 0, 0)
        for i in range(len(pattern)):
            for j in (j for j, word in enumerate(text) if word == pattern[i]):
                length = 0
                while (
                    i + length < len(pattern)
                    and j + length < len(text)
                    and pattern[i + length] == text[j + length]
                ):
                    length += 1
                best = (i, j, length) if length > best[2] else best
        i, j, length = best
        if length < min_match:
            return tiles
        tiles.append(best)
        pattern[i : i + length], text[j : j + length] = [None] * length, [...] * length


def tokenize_item(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", unicodedata.normalize("NFKC", text or "").lower())


def tokenize_notice(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def reference_mentions(text: str | None, phrases) -> list[tuple]:
    words = tokenize_notice(text)
    tokenized_phrases = [(phrase, phrase.split()) for phrase in phrases]
    candidates = (
        (i, phrase, tokens)
        for phrase, tokens in tokenized_phrases
        for i, word in enumerate(words)
        if word == tokens[0]
    )
    return sorted(
        (i, phrase)
        for i, phrase, tokens in candidates
        if words[i : i + len(tokens)] == tokens
    )


def reference_targets(
    sizes: dict, weights: dict, budget_ratio: float = 1.0, max_repeats: int = 3
) -> dict:
    targets, budget, remaining = {}, budget_ratio * sum(sizes.values()), dict(sizes)
    while remaining:
        total_weight = sum(weights.get(source, 0) for source in remaining)
        allocations = {
            source: budget * weights.get(source, 0) / (total_weight or 1)
            for source in remaining
        }
        if not (
            over_cap := [
                source
                for source in remaining
                if allocations[source] > max_repeats * remaining[source]
            ]
        ):
            return targets | allocations
        for source in over_cap:
            targets[source] = float(max_repeats * remaining.pop(source))
            budget -= targets[source]
    return targets


def round_robin_weights(sources) -> dict:
    return dict(
        zip(
            sorted(sources, key=lambda source: (source is None, source)),
            cycle((1, 2, 3)),
        )
    )


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    digits = extract_digits(text)[::-1]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def reference_importance(
    rows, target_texts: list[str | None], config, features
) -> list[tuple]:
    def hash_ngrams(text: str | None) -> list[int]:
        words = tokenize_notice(text)
        lengths = range(features.shortest, features.longest + 1)
        ngrams = (
            " ".join(words[i : i + length])
            for length in lengths
            for i in range(len(words) - length + 1)
        )
        return [zlib.crc32(ngram.encode()) % features.buckets for ngram in ngrams]

    doc_buckets = [hash_ngrams(text) for _, text, *_ in rows]
    source_counts = Counter(b for buckets in doc_buckets for b in buckets)
    target_counts = Counter(b for text in target_texts for b in hash_ngrams(text))
    source_total = source_counts.total() + features.buckets
    target_total = target_counts.total() + features.buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    scored = []
    for (doc_id, *_), buckets in zip(rows, doc_buckets):
        id_hash = int(
            hashlib.sha256(
                f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        log_weight = sum(log_ratios[b] for b in buckets)
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        scored.append(
            [doc_id, len(buckets), log_weight, log_weight + gumbel_noise, None]
        )
    eligible = [
        row
        for row, (_, text, *_) in zip(scored, rows)
        if len(tokenize_notice(text)) >= config.min_words
    ]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, row in enumerate(eligible[: config.percent * len(eligible) // 100], 1):
        row[4] = rank
    return list(map(tuple, scored))


def reference_triples(rows, anchor_every: int, config) -> list[tuple]:
    valid_rows = [
        (vec_id, label, [math.floor(config.scale * x) for x in vector])
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    valid_rows, (low, high), triples = (
        [row for row in valid_rows if sum(x * x for x in row[2]) < 2**63],
        config.window,
        [],
    )
    for anchor_id, anchor_label, anchor_vector in (
        row for row in valid_rows if row[0] % anchor_every == 0
    ):
        ranked = sorted(
            (-sum(map(int.__mul__, anchor_vector, v)), vec_id, label == anchor_label)
            for vec_id, label, v in valid_rows
        )
        for cost, positive_id in [
            (c, vec_id)
            for c, vec_id, same_label in ranked
            if same_label and vec_id != anchor_id
        ][: config.positives]:
            candidates = [
                (vec_id, -c)
                for c, vec_id, same_label in ranked
                if not same_label and low * cost >= 100 * c >= high * cost
            ]
            for rank, (negative_id, score) in enumerate(
                candidates[: config.negatives], 1
            ):
                triples.append(
                    (anchor_id, positive_id, rank, negative_id, -cost, score)
                )
    return triples


def reference_vector_groups(rows, threshold: float = 0.9) -> list[tuple]:
    unit_vectors = np.zeros((len(rows), max(len(row[1] or ()) for row in rows)))
    for unit_vector, (_, vector, *_) in zip(unit_vectors, rows):
        if (
            vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        ):
            unit_vector[: len(vector)] = np.array(vector) / math.hypot(*vector)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(rows), dtype=bool
    )
    labels = np.arange(len(rows))
    for a, b in zip(*np.nonzero(adjacency)):
        labels[labels == labels[b]] = labels[a]
    min_ids = {}
    for row, label in zip(rows, labels):
        if row[0] is not None:
            min_ids[label] = min(min_ids.get(label, row[0]), row[0])
    results = zip(
        (row[0] for row in rows), adjacency.sum(axis=1), map(min_ids.get, labels)
    )
    return [
        (vec_id, n_links, component, vec_id == component)
        for vec_id, n_links, component in results
    ]


class ReferenceKneserNey:
    """Dictionary-based interpolated modified Kneser-Ney model, with byte fallback for out-of-vocabulary words."""

    def __init__(self, texts: list[str], least_count: int = 2):
        word_counts = Counter(word for text in texts for word in text.encode().split())
        self.known = {
            word for word, count in word_counts.items() if count >= least_count
        }
        self.direct = {}
        self.total = defaultdict(int)
        self.withheld = defaultdict(float)
        counts = Counter(ngram for text in texts for ngram in self.trigrams(text))
        for _ in range(3):
            n, discounts = Counter(counts.values()), {}
            for c in (1, 2, 3):
                d = (
                    c - (c + 1) * n[1] / (n[1] + 2 * n[2]) * n[c + 1] / n[c]
                    if n[c] and n[1]
                    else 0
                )
                discounts[c] = d if 0 < d < c else c / 2
            for ngram, count in counts.items():
                self.direct[ngram] = count - discounts[min(count, 3)]
                self.withheld[ngram[:-1]] += discounts[min(count, 3)]
                self.total[ngram[:-1]] += count
            counts = Counter(ngram[1:] for ngram in counts)

    def trigrams(self, text: str) -> list[tuple]:
        tokens = ["start", "start"]
        words = text.encode().split()
        run_lengths = []
        for i, word in enumerate(words):
            run_lengths.append(
                next(
                    (
                        run_lengths[j] + 1
                        for j in (i - 1, i - 2)
                        if j >= 0 and words[j] == word
                    ),
                    0,
                )
            )
            repeats = min(run_lengths[-1] - 1, 8)
            tokens += ([word] if word in self.known else list(word + b" ")) + [
                f"echo {repeats}"
            ] * repeats
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def probability(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (1 + 8 + 256 + len(self.known))
        )
        if ngram[:-1] not in self.total:
            return lower_order_prob
        return (
            self.direct.get(ngram, 0) + self.withheld[ngram[:-1]] * lower_order_prob
        ) / self.total[ngram[:-1]]

    def loss(self, text: str) -> float | None:
        ngrams = self.trigrams(text)
        return (
            -sum(math.log(self.probability(ngram)) for ngram in ngrams)
            if ngrams and self.total
            else None
        )


def reference_quality(rows, trusted_ids: set[int]) -> list[tuple]:
    def assign_fold(text: str) -> int:
        return xxh64_intdigest(text.encode(), 42) % 2

    def compute_loss_quantile(
        texts: set[str], lang: str | None, quantile: float
    ) -> float | None:
        scored = [
            (losses[lang, text], len(text.encode().split()))
            for text in texts
            if losses[lang, text] is not None
        ]
        sorted_losses = sorted(
            math.ceil(max(total_loss - 20, 0) / n_words * 256) / 256
            for total_loss, n_words in scored
        )
        return (
            sorted_losses[math.ceil(quantile * len(sorted_losses)) - 1]
            if sorted_losses
            else None
        )

    def safe_exp(value: float | None) -> float | None:
        return None if value is None else math.inf if value > 709 else math.exp(value)

    docs, losses, thresholds, results = (
        [(doc_id, text or "", lang) for doc_id, text, lang, *_ in rows],
        {},
        {},
        [],
    )
    for lang in {doc[2] for doc in docs}:
        all_texts = {text for _, text, doc_lang in docs if doc_lang == lang}
        trusted_texts = [
            text
            for doc_id, text, doc_lang in docs
            if doc_lang == lang and doc_id in trusted_ids
        ]
        models = [
            ReferenceKneserNey(
                [text for text in trusted_texts if assign_fold(text) != fold]
            )
            for fold in (0, 1)
        ]
        losses |= {
            (lang, text): models[assign_fold(text)].loss(text) for text in all_texts
        }
        if (
            baseline_loss := compute_loss_quantile(set(trusted_texts), lang, 0.75)
        ) is not None:
            thresholds[lang] = (
                max(baseline_loss, compute_loss_quantile(all_texts, lang, 0.25)) * 2
            )
    for doc_id, text, lang in docs:
        n_words = len(text.encode().split())
        loss_per_word = losses[lang, text] and losses[lang, text] / n_words
        cutoff = (
            thresholds[lang] + (n_words and 20 / n_words)
            if lang in thresholds
            else None
        )
        keep = cutoff is None or loss_per_word is not None and loss_per_word <= cutoff
        results.append((doc_id, lang, safe_exp(loss_per_word), safe_exp(cutoff), keep))
    return results
