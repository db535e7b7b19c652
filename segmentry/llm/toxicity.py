"""Toxicity scoring with a subsequence-kernel support vector machine (SVM) trained on labelled sentences.

Scores are max-pooled from spans to sentences and from sentences to texts, so surrounding text does not dilute an
insult. This is multiple-instance learning (Andrews et al., 2002). A span is a word with punctuation removed, a
punctuation-delimited part of a word, or a run of single characters such as ``f o o l``. The kernel is robust to
inserted characters. There is no built-in word list: the model learns only from the labels.

Some insults also have harmless meanings. If the labels show that texts with just one such span are mostly clean, the
model requires a second toxic span.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from segmentry.llm.memory import release_memory
from segmentry.llm.ragged import (
    find_equal_runs,
    run_ids,
    concat_ranges,
    reduce_runs,
    run_starts,
)
from segmentry.llm.string_kernel import StringSVM, SubsequenceKernel, fit_string_svm
from segmentry.llm.texts import (
    NON_WORD_PATTERN,
    StringCache,
    EncodedWords,
    flatten_non_blank,
    map_text_slices,
)
from segmentry.llm.training import SampleBound, sample_labelled_texts, sigmoid

TOXICITY_THRESHOLD = 0.7
# Log-odds assigned to a span that lies on the SVM margin.
MARGIN_LOG_ODDS = 5.0
# Assumed fraction of texts containing an insult that are mislabelled as clean.
LABEL_NOISE = 0.02
STEM_LENGTHS = (4, 5, 6, 7)
MIN_SPELLED_OUT_LENGTH = 3
# Longer spans (e.g. encoded files) are split into overlapping windows, as the kernel needs about 1 KB per character.
MAX_SPAN_LENGTH = 256
WINDOW_OVERLAP = 32
SENTENCE_END = r"[.!?]\s|\n"
# Hard negative mining stops when no remaining clean span has a margin above this value.
SAFE_MARGIN = -0.3
# Placeholder for an inserted character in augmented training data. Never occurs in a real span.
FILLER = "_"
# Candidate log-odds penalties for a toxic span that is not corroborated by a second one.
PENALTY_GRID = np.arange(0, 10.5, 0.5)


@dataclass(frozen=True)
class ToxicityOptions:
    """Training hyperparameters. Each pass adds up to ``rivals_per_pass`` top-scoring clean spans as hard negatives."""

    kernel: SubsequenceKernel = SubsequenceKernel()
    landmarks: int = 768
    max_witnesses: int = 512
    rivals_per_pass: int = 1000
    max_passes: int = 8
    cost: float = 30.0


@dataclass(frozen=True)
class SpanPooling:
    """Max-pools span log-odds per text, minus a ``doubt`` penalty scaled by how clean the second-highest span is.

    The penalty is skipped for texts containing one of the ``sure`` spans, which almost never occur in clean texts.
    """

    sure: pa.Array
    doubt: float = 0.0

    def scores(self, spans: EncodedWords, margins: np.ndarray) -> np.ndarray:
        """Return the toxicity score of each text, given the SVM ``margins`` for ``spans.vocabulary``."""
        max_log_odds, penalty_scale = self._summary(spans, margins)
        return sigmoid(max_log_odds - self.doubt * penalty_scale)

    def fitted(
        self, spans: EncodedWords, margins: np.ndarray, is_toxic: np.ndarray
    ) -> SpanPooling:
        """Return a copy with the smallest penalty giving the best significant accuracy gain, or 0 if there is none."""
        max_log_odds, penalty_scale = self._summary(spans, margins)
        is_correct = (
            sigmoid(max_log_odds - PENALTY_GRID[:, None] * penalty_scale)
            >= TOXICITY_THRESHOLD
        ) == is_toxic
        gains = is_correct.sum(axis=1) - is_correct[0].sum()
        is_significant = gains > 2 * np.sqrt((is_correct != is_correct[0]).sum(axis=1))
        return SpanPooling(
            self.sure, float(PENALTY_GRID[np.argmax(gains * is_significant)])
        )

    def _summary(
        self, spans: EncodedWords, margins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum span log-odds and its penalty scale, from 0 (corroborated) to 1 (isolated)."""
        span_margins = margins[spans.codes]
        max_margins = reduce_runs(np.maximum, span_margins, spans.counts, empty=-np.inf)
        max_positions = np.flatnonzero(
            span_margins == np.repeat(max_margins, spans.counts)
        )
        span_margins[
            max_positions[
                np.searchsorted(
                    max_positions, run_starts(spans.counts)[spans.counts > 0]
                )
            ]
        ] = -np.inf
        second_margins = reduce_runs(np.maximum, span_margins, spans.counts)
        is_unambiguous = pc.is_in(spans.vocabulary, self.sure).to_numpy(
            zero_copy_only=False
        )
        has_unambiguous = reduce_runs(
            np.logical_or, is_unambiguous[spans.codes], spans.counts
        )
        return MARGIN_LOG_ODDS * max_margins, np.where(
            has_unambiguous, 0, np.clip(-second_margins, 0, 1)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A span-level SVM and the pooling that turns its margins into scores. Both are None if no insult was found."""

    machine: StringSVM | None = None
    pooling: SpanPooling | None = None

    def score(self, text: Column | str = "text") -> Column:
        """Score the full text from 0 to 1. Nulls and texts without words score 0."""
        if self.machine is None:
            return lit(0.0)
        return map_text_slices(
            text,
            lambda: partial(
                score_texts, StringCache(self.machine.margins), self.pooling
            ),
            "double",
        )


@dataclass(frozen=True)
class LabelledSentences:
    """Training spans grouped by sentence (``spans``) and by text (``texts``).

    ``toxic`` and ``clean`` are sentence masks. ``evidence`` and ``is_sure`` have one entry per distinct span.
    """

    spans: EncodedWords
    toxic: np.ndarray
    clean: np.ndarray
    evidence: np.ndarray
    is_sure: np.ndarray
    texts: EncodedWords
    is_toxic_text: np.ndarray


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    bound: SampleBound = SampleBound(),
    options: ToxicityOptions = ToxicityOptions(),
) -> ToxicityModel:
    """Train on a sample, limited by ``bound``, of the documents whose ``doc_id`` is labelled 0 or 1 in ``labels``.

    A document may be a single sentence. If either class has no examples, the model scores every text 0.
    """
    texts, is_toxic = sample_labelled_texts(documents, labels, label_col, bound)
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel()
    model = _train_model(label_sentences(texts, is_toxic), options)
    release_memory()
    return model


def score_texts(
    margins: Callable[[pa.Array], np.ndarray], pooling: SpanPooling, texts: pa.Array
) -> pa.Array:
    """Score an in-memory array of texts, calling ``margins`` to get the SVM margin of each distinct span."""
    spans = extract_spans(texts)
    return pa.array(pooling.scores(spans, margins(spans.vocabulary)))


def extract_spans(texts: pa.Array) -> EncodedWords:
    """Return the lowercased spans of each text, in no particular order."""
    raw_words = EncodedWords.split(texts)
    words = raw_words.plain()
    parts, part_text_ids = _split_on_punctuation(raw_words)
    spelled_words, spelled_text_ids = _join_spelled_out_words(words)
    encoded = pa.concat_arrays(
        [words.vocabulary, parts, spelled_words]
    ).dictionary_encode()
    codes = np.concatenate(
        [words.codes, encoded.indices.to_numpy()[len(words.vocabulary) :]]
    )
    text_ids = np.concatenate([run_ids(words.counts), part_text_ids, spelled_text_ids])
    order = np.argsort(text_ids, kind="stable")
    return _split_long_spans(
        EncodedWords(
            encoded.dictionary,
            codes[order],
            np.bincount(text_ids, minlength=len(texts)),
        )
    )


def label_sentences(texts: pa.Array, is_toxic: np.ndarray) -> LabelledSentences:
    """Propagate text-level labels to sentences.

    Every sentence in a clean text is clean. A sentence in a toxic text is toxic if it contains a span that is
    significantly associated with toxic texts, or that explains the text's label better than all its other spans
    combined. The remaining sentences are left unlabelled.
    """
    keep_mask = np.ones(len(texts), bool)
    keep_mask[is_toxic] = ~_flag_near_duplicates(texts.filter(is_toxic))
    texts, is_toxic = texts.filter(keep_mask), is_toxic[keep_mask]
    sentences, sentence_counts = flatten_non_blank(
        pc.split_pattern_regex(texts, SENTENCE_END)
    )
    spans = extract_spans(sentences)
    release_memory()
    span_text_ids = np.repeat(run_ids(sentence_counts), spans.counts)
    text_ids, span_ids = _distinct_pairs(span_text_ids, spans.codes)
    evidence = _span_log_likelihood_ratios(
        spans.vocabulary, text_ids, span_ids, is_toxic
    )
    total_evidence = reduce_runs(
        np.logaddexp, evidence[span_ids], np.bincount(text_ids, minlength=len(texts))
    )
    thresholds = np.minimum(
        total_evidence - np.log(2), np.log(len(spans.vocabulary) + 1)
    )
    exceeds_threshold = evidence[spans.codes] > np.maximum(thresholds, 0)[span_text_ids]
    in_toxic_text = np.repeat(is_toxic, sentence_counts)
    is_toxic_sentence = in_toxic_text & reduce_runs(
        np.logical_or, exceeds_threshold, spans.counts
    )
    n_toxic, n_clean = (
        np.bincount(span_ids, mask[text_ids], len(evidence))
        for mask in (is_toxic, ~is_toxic)
    )
    is_unambiguous = n_clean + 1 <= LABEL_NOISE * n_toxic
    text_spans = EncodedWords(
        spans.vocabulary,
        spans.codes,
        reduce_runs(np.add, spans.counts, sentence_counts),
    )
    return LabelledSentences(
        spans,
        is_toxic_sentence,
        ~in_toxic_text,
        evidence,
        is_unambiguous,
        text_spans,
        is_toxic,
    )


def train_on_sentences(
    sentences: LabelledSentences, options: ToxicityOptions
) -> StringSVM | None:
    """Train an SVM to separate each toxic sentence's witness (its highest-evidence span) from clean-sentence spans.

    Few clean spans lie near the margin, so training uses hard negative mining: those found after each fit are added
    to the next, until no new ones appear. The landmarks are the witnesses and the hardest negatives.
    """
    spans = sentences.spans
    evidence = sentences.evidence[spans.codes]
    has_max_evidence = evidence == np.repeat(
        reduce_runs(np.maximum, evidence, spans.counts), spans.counts
    )
    votes = np.bincount(
        spans.codes[has_max_evidence & np.repeat(sentences.toxic, spans.counts)]
    )
    witness_ids = np.argsort(-votes, kind="stable")[
        : min(np.count_nonzero(votes), options.max_witnesses)
    ]
    if not len(witness_ids):
        return None
    witness_weights = np.sqrt(votes[witness_ids] / votes[witness_ids].mean())
    positives, positive_weights = _augment_with_fillers(
        spans.vocabulary.take(witness_ids).to_pylist(), witness_weights
    )
    negatives = spans.vocabulary.take(
        np.setdiff1d(spans.codes[np.repeat(sentences.clean, spans.counts)], witness_ids)
    )

    def fit_with_negatives(indices: np.ndarray) -> StringSVM:
        strings = pa.concat_arrays([positives, negatives.take(indices)])
        signs = np.repeat([1.0, -1.0], [len(positives), len(indices)])
        costs = options.cost * np.concatenate([positive_weights, np.ones(len(indices))])
        landmarks = pa.concat_arrays(
            [spans.vocabulary.take(witness_ids), negatives.take(indices)]
        )[: options.landmarks]
        return fit_string_svm(options.kernel, strings, signs, costs, landmarks)

    hard_negatives = np.arange(0)
    max_margins = np.full(len(negatives), -np.inf)
    svm = fit_with_negatives(hard_negatives)
    for _ in range(options.max_passes):
        margins = svm.margins(negatives)
        max_margins = np.maximum(max_margins, margins)
        margins[hard_negatives] = -np.inf
        if not (margins > SAFE_MARGIN).any():
            break
        candidates = np.argsort(-margins, kind="stable")[: options.rivals_per_pass]
        hard_negatives = np.append(hard_negatives, candidates[margins[candidates] > -1])
        svm = fit_with_negatives(
            hard_negatives[np.argsort(-max_margins[hard_negatives], kind="stable")]
        )
    return svm


def _train_model(
    sentences: LabelledSentences, options: ToxicityOptions
) -> ToxicityModel:
    svm = train_on_sentences(sentences, options)
    if svm is None:
        return ToxicityModel()
    vocabulary = sentences.texts.vocabulary
    pooling = SpanPooling(vocabulary.filter(sentences.is_sure))
    return ToxicityModel(
        svm,
        pooling.fitted(
            sentences.texts, svm.margins(vocabulary), sentences.is_toxic_text
        ),
    )


def _split_long_spans(spans: EncodedWords) -> EncodedWords:
    """Replace each span longer than ``MAX_SPAN_LENGTH`` with overlapping windows that cover it."""
    is_long = pc.utf8_length(spans.vocabulary).to_numpy() > MAX_SPAN_LENGTH
    if not is_long.any():
        return spans
    short_spans = spans.vocabulary.filter(~is_long)
    stride = MAX_SPAN_LENGTH - WINDOW_OVERLAP
    windows = [
        [
            span[start : start + MAX_SPAN_LENGTH]
            for start in range(0, len(span) - WINDOW_OVERLAP, stride)
        ]
        for span in spans.vocabulary.filter(is_long).to_pylist()
    ]
    starts = np.cumsum(~is_long, dtype=np.int32) - 1
    sizes = np.ones(len(is_long), np.int32)
    sizes[is_long] = list(map(len, windows))
    starts[is_long] = len(short_spans) + run_starts(sizes[is_long])
    encoded = pa.concat_arrays(
        [short_spans, pa.array(windows).flatten()]
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()[
        concat_ranges(starts[spans.codes], sizes[spans.codes])
    ]
    return EncodedWords(
        encoded.dictionary, codes, reduce_runs(np.add, sizes[spans.codes], spans.counts)
    )


def _split_on_punctuation(raw_words: EncodedWords) -> tuple[pa.Array, np.ndarray]:
    """Split words such as ``you,fool`` on punctuation. Return the parts and the text index of each."""
    is_joined = pc.match_substring_regex(
        raw_words.vocabulary, rf"[\p{{L}}\p{{N}}]{NON_WORD_PATTERN}[\p{{L}}\p{{N}}]"
    )
    positions = np.flatnonzero(
        is_joined.to_numpy(zero_copy_only=False)[raw_words.codes]
    )
    joined_words = pc.utf8_lower(raw_words.vocabulary.take(raw_words.codes[positions]))
    parts, counts = flatten_non_blank(
        pc.split_pattern_regex(joined_words, NON_WORD_PATTERN)
    )
    return parts, np.repeat(
        np.searchsorted(np.cumsum(raw_words.counts), positions, side="right"), counts
    )


def _join_spelled_out_words(words: EncodedWords) -> tuple[pa.Array, np.ndarray]:
    """Join runs of single-character words. Return the joined words and the text index of each."""
    is_single_char = (pc.utf8_length(words.vocabulary).to_numpy() == 1)[words.codes]
    text_ids = np.where(is_single_char, run_ids(words.counts), -1)
    starts, lengths = find_equal_runs(text_ids)
    is_spelled_out = is_single_char[starts] & (lengths >= MIN_SPELLED_OUT_LENGTH)
    starts = starts[is_spelled_out]
    lengths = lengths[is_spelled_out]
    characters = words.vocabulary.take(words.codes[concat_ranges(starts, lengths)])
    runs = pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), characters)
    return pc.binary_join(runs, ""), text_ids[starts]


def _flag_near_duplicates(texts: pa.Array) -> np.ndarray:
    """Flag near-duplicates of earlier texts, which would make every rare word in a toxic text look like an insult."""
    shingles, counts = EncodedWords.split(texts).shingles(3)
    text_ids = run_ids(counts)
    _, first_indices, inverse = np.unique(
        shingles, return_index=True, return_inverse=True
    )
    duplicate_counts = np.bincount(
        text_ids, text_ids[first_indices][inverse] != text_ids, len(texts)
    )
    return (counts >= 20) & (duplicate_counts > 0.6 * counts)


def _span_log_likelihood_ratios(
    vocabulary: pa.Array,
    text_ids: np.ndarray,
    span_ids: np.ndarray,
    is_toxic: np.ndarray,
) -> np.ndarray:
    """Return each span's log-likelihood ratio of being an insult versus occurring independently of the labels.

    Text ``text_ids[i]`` contains span ``span_ids[i]``. A span that never occurs in a clean text gets a bonus: the
    amount by which its stem's evidence exceeds that of the best span with that stem. The bonus is large for a set of
    inflected forms and zero for a span that merely resembles a single insult.
    """
    base_rate = (is_toxic[text_ids].sum() + 1) / (len(text_ids) + 2)
    text_log_ratios = np.log(
        np.where(is_toxic, (1 - LABEL_NOISE) / base_rate, LABEL_NOISE / (1 - base_rate))
    )
    evidence = np.bincount(span_ids, text_log_ratios[text_ids], len(vocabulary))
    is_toxic_only = (
        np.bincount(span_ids[~is_toxic[text_ids]], minlength=len(vocabulary)) == 0
    )
    stem_bonus = np.zeros(len(vocabulary))
    for length in STEM_LENGTHS:
        stems = (
            pc.utf8_slice_codeunits(vocabulary, 0, length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        stem_text_ids, stem_ids = _distinct_pairs(text_ids, stems[span_ids])
        max_span_evidence = np.zeros(len(vocabulary))
        np.maximum.at(max_span_evidence, stems, evidence)
        stem_evidence = np.bincount(
            stem_ids, text_log_ratios[stem_text_ids], len(vocabulary)
        )
        stem_bonus = np.maximum(stem_bonus, (stem_evidence - max_span_evidence)[stems])
    return evidence + stem_bonus * is_toxic_only


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(left << 32 | right)
    return np.divmod(pairs[find_equal_runs(pairs)[0]], 1 << 32)


def _augment_with_fillers(
    insults: list[str], weights: np.ndarray, n_positions: int = 8
) -> tuple[pa.Array, np.ndarray]:
    """Add variants of each insult with one or two fillers inserted. Their weights sum to the original's weight."""
    strings, sample_weights = [], []
    for insult, weight in zip(insults, weights):
        third, half = len(insult) // 3, len(insult) // 2
        positions = np.unique(
            np.linspace(0, len(insult), n_positions).round().astype(int)
        )
        splits = [*zip(positions), (half, half), (third, len(insult) - third)]
        strings += [
            insult,
            *(
                FILLER.join(insult[a:b] for a, b in pairwise([0, *split, None]))
                for split in splits
            ),
        ]
        sample_weights += [weight] + [weight / len(splits)] * len(splits)
    return pa.array(strings), np.array(sample_weights)
