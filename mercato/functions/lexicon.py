"""The default market-term lexicon of the news labelling, and the finance terms used
to augment training text. Terms are matched as lower-case substrings.
"""

# Market terms that vote for a positive label (29), in alphabetical order.
POSITIVE_TERMS = [
    "beat expectations", "breakout", "bull", "bullish", "buy", "climb", "earnings beat", "excellent",
    "gain", "growth", "higher", "increase", "jump", "momentum", "outperform", "positive", "profit",
    "rally", "recommend buy", "record earnings", "revenue growth", "rise", "soar", "strong",
    "support level", "surge", "target price up", "upgrade", "uptrend",
]

# Market terms that vote for a negative label (29), in alphabetical order.
NEGATIVE_TERMS = [
    "avoid", "bear", "bearish", "correction", "crash", "decline", "decrease", "disappointing",
    "downgrade", "downtrend", "drop", "earnings miss", "fall", "loss", "losses", "lower",
    "miss expectations", "negative", "plunge", "poor", "recommend sell", "resistance",
    "revenue decline", "sell", "sink", "target price down", "tumble", "underperform", "weak",
]

# Market terms that vote for a neutral label (15), in alphabetical order.
NEUTRAL_TERMS = [
    "cautious", "consolidation", "hold", "maintain", "mixed", "moderate", "monitor", "neutral",
    "range", "sideways", "stable", "steady", "uncertain", "wait", "watch",
]

# Strong phrases that raise the confidence score (7 positive, 7 negative).
STRONG_POSITIVE_TERMS = [
    "beat expectations", "bullish", "excellent", "record earnings", "strong buy", "surge", "target price up",
]
STRONG_NEGATIVE_TERMS = [
    "avoid", "bearish", "crash", "disappointing", "miss expectations", "strong sell", "target price down",
]

# Finance terms inserted into text by the insertion augmentation.
INSERTION_TERMS = ["earnings", "investor", "market", "price", "stock", "trading"]

# Neutral band of the polarity vote: polarity within [-0.2, 0.2] votes neutral.
POLARITY_BAND = 0.2

# Labels of the lexicon labelling and their training codes.
LABELS = ["Negative", "Neutral", "Positive"]
