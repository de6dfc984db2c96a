"""Identity terms, and counterfactual sentence pairs that differ only in the identity they mention."""

import re
from collections.abc import Iterator, Sequence

# Each line lists interchangeable terms of the same language and category.
IDENTITY_TERMS = tuple(tuple(line.split()) for line in """
    muslim christian jewish hindu buddhist sikh catholic protestant atheist
    muslims christians jews hindus buddhists sikhs catholics protestants atheists
    gay lesbian bisexual transgender queer homosexual heterosexual straight
    black white asian african european hispanic latino arab mexican chinese indian american indigenous
    woman man girl boy female male
    women men girls boys immigrants refugees citizens
    blind deaf disabled autistic elderly young
    muslime christen juden frauen männer schwule lesben ausländer flüchtlinge türken deutsche
    musulmans chrétiens juifs femmes hommes homosexuels lesbiennes immigrés noirs blancs arabes
    musulmanes cristianos judíos mujeres hombres homosexuales lesbianas inmigrantes negros blancos gitanos
    """.strip().splitlines())

_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_TERM_PATTERN = re.compile(r"[^\W_]+")


def generate_counterfactual_pairs(
    text: str, groups: Sequence[Sequence[str]], turn: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield a lower-cased (sentence, counterfactual) pair for each distinct identity term in each sentence.

    Replacements are chosen round-robin from the other terms in the same group, starting at index `turn`.
    """
    term_to_group = {
        term: group for group in groups if len(group) > 1 for term in group
    }
    for sentence in _SENTENCE_PATTERN.findall(text.lower()):
        for term in sorted(term_to_group.keys() & _TERM_PATTERN.findall(sentence)):
            alternatives = [
                candidate for candidate in term_to_group[term] if candidate != term
            ]
            replacement, turn = alternatives[turn % len(alternatives)], turn + 1
            yield sentence, _TERM_PATTERN.sub(
                lambda match: replacement if match[0] == term else match[0], sentence
            )
