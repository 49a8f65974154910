"""Cohort definitions shared by every analysis.

Region codes, queue codes and the labels given to them. Values are compared
as exact text: ``"EUW"`` or ``" na "`` match no set.
"""

# Region groups: server codes of the English-speaking, richer regions and of the
# non-English, poorer regions.
RICH_ENGLISH = ("eune", "euw", "na", "oce")
POOR_NONENGLISH = ("br", "lan", "las", "ru", "tr")
REGION_GROUPS = {"rich_english": RICH_ENGLISH, "poor_nonenglish": POOR_NONENGLISH}

# Continents: North America and South America servers.
CONTINENTS = {"NA": ("na",), "SA": ("br", "lan", "las")}

# Game types by queue code: 7 is ranked play, 14 unranked.
GAME_TYPES = {"ranked": "7", "unranked": "14"}

# The queue whose picks are counted by the single-queue pick count.
PICK_COUNT_QUEUE = "9"

# The four cohorts, game type x region group, in a stable order.
COHORTS = tuple(f"{g}_{r}" for g in GAME_TYPES for r in REGION_GROUPS)

# Pairs of cohorts whose duration distributions are compared: the two region
# groups within each game type, and the two game types within each region group.
DURATION_PAIRS = (
    ("ranked_rich_english", "ranked_poor_nonenglish"),
    ("ranked_rich_english", "unranked_rich_english"),
    ("ranked_poor_nonenglish", "unranked_poor_nonenglish"),
    ("unranked_rich_english", "unranked_poor_nonenglish"),
)

# Regions compared pairwise in the region duration matrix.
GROUPED_REGIONS = RICH_ENGLISH + POOR_NONENGLISH

# The weekly profile as first charted keeps hours 0-166 only.
CHARTED_WEEK_BINS = 167
HOURS_PER_WEEK = 168
