"""Autocoding of reported wordings to dictionary terms, e.g. "sudden kidney parched" to "Acute kidney dryness".

Most wordings occur only once, so the coder learns individual words rather than whole wordings. The
model consists of two tables, and prediction joins against each:

* ``lexicon`` maps each word and its spelling variants to a canonical word from a dictionary term, called
  its ``meaning``. Stop words map to null, and out-of-vocabulary words map to themselves.
* ``rules`` maps a set of meanings to a term. Rules are learned from both coded events and the
  dictionary, so a term that has never been reported can still be predicted.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions.expressions import evaluate_once, normalize_text
from cohortwatch.operators.skew import skew_aware_join
from cohortwatch.plans.models.scoring import assign_train_test_split
from cohortwatch.sources.store import Store, Table
from cohortwatch.sources.workspace import checkpoint

LEXICON = Table("lexicon")
RULES = Table("rules")

# Minimum number of distinct terms a word must occur with to be learned. Rarer words are treated as typos.
_MIN_TERMS = 3

# A word maps to a canonical word only if at least this fraction of the terms it occurs with contain that canonical word.
_MIN_AGREEMENT = 0.4

# Minimum word length for fuzzy matching, which allows one edit: a deleted, inserted or substituted letter or space.
_MIN_FUZZY_LENGTH = 3


@dataclass(frozen=True)
class TermCoder:
    lexicon: DataFrame
    rules: DataFrame

    @classmethod
    def train(cls, coded_events: DataFrame, dictionary: DataFrame) -> "TermCoder":
        """Train on ``coded_events(reported_term, pt)``. Every ``pt`` must be in ``dictionary``."""
        examples = coded_events.groupBy("reported_term", "pt").count()
        examples = examples.select(
            _words("reported_term").alias("words"), "pt", F.col("count").alias("n")
        )
        dictionary_entries = dictionary.select(
            _words("pt").alias("words"), "pt", F.lit(1).alias("n")
        )
        examples = checkpoint(
            examples.unionByName(dictionary_entries).withColumn(
                "_wording", F.md5(F.array_join("words", " "))
            )
        )
        lexicon = checkpoint(_learn_lexicon(examples, dictionary_entries))
        return cls(
            lexicon,
            _learn_rules(
                examples.join(_extract_meanings(examples, lexicon), "_wording")
            ),
        )

    def save(self, store: Store) -> None:
        store.replace({LEXICON: self.lexicon, RULES: self.rules}, "coder")

    @classmethod
    def load(cls, store: Store) -> "TermCoder":
        commits = store.commits()
        return cls(store.read(LEXICON, commits), store.read(RULES, commits))

    def code(self, records: DataFrame) -> DataFrame:
        """Add ``predicted_pt``, based only on the words in ``reported_term``.

        Prefer the rule that matches all of a wording's meanings. Otherwise, fall back to the best rule
        for all but one of them, then for a single meaning, then for the empty set.
        """
        # Use a hash as the join key to avoid repeating a long wording for each of its words.
        wording_key = F.md5("reported_term")
        wordings = records.select("reported_term").distinct()
        wordings = checkpoint(
            wordings.select(
                wording_key.alias("_wording"), _words("reported_term").alias("words")
            )
        )
        meaning_sets = _extract_meanings(
            wordings,
            self.lexicon,
            self.rules.select(F.explode("meanings").alias("meaning")),
        )
        # Match subsets by hash signature, so the cost is linear in the number of meanings per wording.
        hashed_sets = meaning_sets.withColumn(
            "whole", evaluate_once(_xor_set_hash("meanings"))
        )
        singleton_hashes = F.transform("meanings", lambda meaning: F.xxhash64(meaning))
        leave_one_out_hashes = F.transform(
            singleton_hashes,
            lambda meaning_hash: meaning_hash.bitwiseXOR(F.col("whole")),
        )
        subset_hashes = F.concat(
            F.array("whole", F.lit(0)), leave_one_out_hashes, singleton_hashes
        )
        candidates = hashed_sets.select(
            "_wording", F.explode(subset_hashes).alias("signature")
        )
        best_term = F.max(F.struct(F.size("meanings"), "strength", "pt"))["pt"]
        matched_rules = skew_aware_join(
            candidates,
            self.rules.withColumn("signature", _xor_set_hash("meanings")),
            "signature",
            costly=True,
        )
        predictions = matched_rules.groupBy("_wording").agg(
            best_term.alias("predicted_pt")
        )
        return skew_aware_join(
            records.withColumn("_wording", wording_key),
            checkpoint(predictions),
            "_wording",
            "left",
        ).drop("_wording")


def split_for_coding(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Assign each record with a wording a ``split``: train, test, or uncoded if it has no dictionary term."""
    reported_events = records.where("reported_term IS NOT NULL").select(
        "row_id", "reported_term", "pt"
    )
    flagged_events = skew_aware_join(
        reported_events, dictionary.selectExpr("pt", "true AS is_coded"), "pt", "left"
    )
    split = F.when(F.col("is_coded"), assign_train_test_split("row_id")).otherwise(
        "uncoded"
    )
    return flagged_events.withColumn("split", split).drop("is_coded")


def _words(column_name: str) -> Column:
    return F.sort_array(
        F.array_distinct(
            F.regexp_extract_all(
                normalize_text(column_name), F.lit(r"[\p{L}\p{M}\p{N}'-]+"), 0
            )
        )
    )


def _spellings(word: Column) -> Column:
    """Return the word followed by its single-character deletions. Words one edit apart share a variant."""
    return F.concat(
        F.array(word),
        _fuzzy_variants(word, lambda pos: F.overlay(word, F.lit(""), pos, 1)),
    )


def _fuzzy_variants(word: Column, make_variant: Callable[[Column], Column]) -> Column:
    meets_min_length = F.length(word) >= _MIN_FUZZY_LENGTH
    return F.when(
        meets_min_length,
        F.transform(F.sequence(F.lit(1), F.length(word)), make_variant),
    ).otherwise(F.array())


def _xor_set_hash(column_name: str) -> Column:
    """Hash a set of meanings by XORing the element hashes, so any element can be removed with another XOR."""
    return F.aggregate(
        column_name,
        F.lit(0).cast("long"),
        lambda acc, meaning: acc.bitwiseXOR(F.xxhash64(meaning)),
    )


def _candidate_subsets(meanings: Column) -> Column:
    """Return the full set, the empty set, and every leave-one-out and singleton subset."""
    leave_one_out = F.transform(
        meanings, lambda meaning: F.array_remove(meanings, meaning)
    )
    singletons = F.transform(meanings, lambda meaning: F.array(meaning))
    return F.array_distinct(
        F.concat(F.array(meanings, F.array()), leave_one_out, singletons)
    )


def _learn_lexicon(examples: DataFrame, dictionary_entries: DataFrame) -> DataFrame:
    """Learn the lexicon from distinct term counts. Event counts would map every stop word to the most common term."""
    word_terms = checkpoint(
        examples.select(F.explode("words").alias("word"), "pt").distinct()
    )
    term_counts = (
        word_terms.groupBy("word")
        .agg(F.count("*").alias("n_terms"))
        .where(F.col("n_terms") >= _MIN_TERMS)
    )
    cooccurrences = (
        word_terms.select("word", F.explode(_words("pt")).alias("meaning"))
        .groupBy("word", "meaning")
        .count()
    )
    similarity = -F.levenshtein("word", "meaning")
    best_matches = (
        cooccurrences.groupBy("word")
        .agg(F.max(F.struct("count", similarity, "meaning")).alias("best"))
        .join(term_counts, "word")
    )
    meets_threshold = F.col("best.count") >= F.greatest(
        F.lit(_MIN_TERMS), _MIN_AGREEMENT * F.col("n_terms")
    )
    learned_words = best_matches.select(
        "word",
        F.when(meets_threshold, F.col("best.meaning")).alias("meaning"),
        "n_terms",
    )
    learned_words = learned_words.withColumn("literal", F.lit(False))
    dictionary_words = (
        dictionary_entries.select(F.explode("words").alias("word"))
        .groupBy("word")
        .count()
    )
    dictionary_words = dictionary_words.selectExpr(
        "word", "word AS meaning", "count AS n_terms", "true AS literal"
    )
    spellings = learned_words.union(dictionary_words).select(
        "*", F.posexplode(_spellings(F.col("word"))).alias("at", "spelling")
    )
    best_entry = F.max(
        F.expr(
            "struct(at = 0 AS is_word, literal AND at = 0 AS is_literal, n_terms, meaning)"
        )
    )
    return (
        spellings.groupBy("spelling")
        .agg(best_entry.alias("choice"))
        .select("spelling", "choice.*")
        .drop("is_literal")
    )


def _extract_meanings(
    wordings: DataFrame, lexicon: DataFrame, allowed_meanings: DataFrame | None = None
) -> DataFrame:
    """Return each wording's sorted ``meanings``, restricted to ``allowed_meanings`` if given.

    Each distinct word is resolved only once.
    """
    words = wordings.select("_wording", F.explode_outer("words").alias("word"))
    word_meanings = _resolve_word_meanings(
        words.select("word").dropna().distinct(), lexicon
    )
    word_meanings = checkpoint(
        word_meanings
        if allowed_meanings is None
        else word_meanings.join(allowed_meanings.distinct(), "meaning", "left_semi")
    )
    meanings = F.sort_array(F.collect_set("meaning")).alias("meanings")
    return (
        skew_aware_join(words, word_meanings, "word", "left")
        .groupBy("_wording")
        .agg(meanings)
    )


def _resolve_word_meanings(words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Resolve each word to the meanings of its closest candidate whose parts are all in the lexicon.

    A candidate is either a spelling variant or a split into two words, to correct a missing space.
    """
    word = F.col("word")
    spelling_candidates = F.transform(
        _spellings(word), lambda spelling: F.array(spelling)
    )
    split_candidates = _fuzzy_variants(
        word, lambda pos: F.array(F.left(word, pos), F.substr(word, pos + 1))
    )
    # Skip words more than twice as long as the longest lexicon entry, since they cannot match.
    max_length = lexicon.agg(F.max(F.length("spelling"))).first()[0] or 0
    eligible_words = words.where(F.length(word) <= 2 * max_length)
    candidates = eligible_words.select(
        "word",
        F.posexplode(F.concat(spelling_candidates, split_candidates)).alias(
            "at", "parts"
        ),
    )
    matches = (
        candidates.withColumn("spelling", F.explode("parts"))
        .join(lexicon, "spelling")
        .groupBy("word", "at", "parts")
    )
    matches = matches.agg(
        F.expr("count(*) = size(parts) AS is_complete"),
        F.expr("int(at > 0) + count_if(NOT is_word) AS n_slips"),
        F.expr("min(n_terms) AS n_terms"),
        F.expr("sort_array(collect_list(meaning)) AS meanings"),
    )
    valid_matches = matches.where("is_complete AND n_slips + size(parts) <= 3").groupBy(
        "word"
    )
    best_matches = valid_matches.agg(
        F.expr(
            "max(struct(-n_slips, -size(parts), n_terms, meanings)).meanings AS meanings"
        )
    )
    return words.join(best_matches, "word", "left").selectExpr(
        "word", "explode(coalesce(meanings, array(word))) AS meaning"
    )


def _learn_rules(examples: DataFrame) -> DataFrame:
    """Map each set of meanings to the term most often coded from it, or else the most common term containing it."""
    exact_matches = examples.selectExpr("meanings", "pt", "n AS exactly", "0 AS partly")
    terms = (
        examples.groupBy("pt")
        .agg(F.sum("n").alias("n"))
        .withColumn("words", evaluate_once(_words("pt")))
    )
    partial_matches = terms.select(
        F.explode(_candidate_subsets(F.col("words"))), "pt", F.lit(0), "n"
    )
    support = exact_matches.union(partial_matches).groupBy("meanings", "pt")
    support = support.agg(
        F.struct(
            F.sum("exactly").alias("exactly"), F.sum("partly").alias("partly")
        ).alias("support")
    )
    rules = support.groupBy("meanings").agg(
        F.max(F.struct("support", "pt")).alias("best")
    )
    return rules.selectExpr(
        "meanings", "best.pt", "best.support.exactly + best.support.partly AS strength"
    )
