"""Hand-written sentences with person names annotated in brackets. All people and addresses are fictional.

None of the names appears in a context pattern that the tagger is trained on.
"""

import re

from quadrille.llm.pii_examples import Example
from quadrille.llm.pii_patterns import Span

_SENTENCES = """
The invoice was approved on Friday after [Laura Whitcombe] had checked the totals.
[Peter Lindqvist] joined the firm in March, and [Lindqvist] now runs the Oslo office.
According to [Fatima Rahmani], the bridge will reopen before Christmas.
We interviewed [Carlos Ibarra] and [Emily Thornton] about the flooding in North Yorkshire.
Minutes were taken; [Susan Okafor] chaired and [Daniel Brandt] sent apologies.
The flat belongs to [Olga Petrenko], who bought it from [Martin Keane] last year.
Questions go to [Tamsin Rourke] (tamsin.rourke@mail.example) until further notice.
[Ngozi Adeyemi] won the second heat, ahead of [Hannah Vogel].
Police have asked anyone who saw [Kevin Doherty] on Tuesday to come forward. [Doherty] is 34.
Photo courtesy of [Yuki Tanabe].
When [Robert Ashdown] retired, the Finance Committee gave a dinner at the Grand Hotel.
The prescription for [Margaret Ellwood] was renewed for three months.
Gestern hat [Wolfgang Reuter] den Vertrag in Hamburg unterschrieben.
La réunion avec [Nathalie Perrault] est reportée à lundi.
El informe lo presentó [Javier Montoya] ante el Consejo General.
[Bronwyn Tregear] replied from b.tregear@post.example within the hour.
Our neighbour [Siobhan Kavanagh] keeps the spare key.
Both [Michael Osei] and [Priya Raman] were promoted in June.
The claim that [Thomas Hargreave] filed has been settled.
It was [Dariusz Wozniak] who noticed the leak.
Trains to New York leave from Central Station every hour.
The European Central Bank raised its rates again in September.
Install Visual Studio Code and open the Command Palette.
They walked along Albert Road to the Natural History Museum.
Mark the box on the left and return the form by Monday.
Terms And Conditions Apply To All Orders
The Pacific Ocean is larger than South America and North America together.
Black Friday sales were weaker than the Retail Association had hoped.
"""


def examples() -> list[Example]:
    """Return one example per sentence, with the brackets removed and the name spans labeled."""
    parsed_examples = []
    for line in _SENTENCES.strip().splitlines():
        matches = enumerate(re.finditer(r"\[.*?]", line))
        spans = [
            Span("name", match.start() - 2 * i, match.end() - 2 * i - 2)
            for i, match in matches
        ]
        parsed_examples.append(Example(re.sub(r"[][]", "", line), spans))
    return parsed_examples
