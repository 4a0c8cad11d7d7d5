"""Labels for the game's enum codes and array indices."""

# Element order of the per-wheel arrays and of CarDamage.
WHEELS = ("FL", "FR", "RL", "RR")
DAMAGE_ZONES = ("front", "rear", "left", "right", "centre")

# Sentinel value that the game reports until a lap time is available.
NO_LAP_TIME = 2**31 - 1
STATUS_LIVE = 2


def _enumerate_labels(labels: str, first: int = 0) -> dict[int, str]:
    return dict(enumerate(labels.split(), first))


# Labels for the enum fields of the graphics page, in code order.
STATUS = _enumerate_labels("off replay live pause")
SESSION_TYPE = _enumerate_labels(
    "unknown practice qualify race hotlap time_attack drift drag hotstint hotstint_superpole",
    first=-1,
)
FLAG = _enumerate_labels("none blue yellow black white checkered penalty green orange")
TRACK_GRIP = _enumerate_labels("green fast optimum greasy damp wet flooded")
RAIN = _enumerate_labels("none drizzle light medium heavy thunderstorm")
PENALTY = _enumerate_labels("""
    none drive_through_cutting stop_go_10_cutting stop_go_20_cutting stop_go_30_cutting
    disqualified_cutting remove_best_lap_cutting drive_through_pit_speeding
    stop_go_10_pit_speeding stop_go_20_pit_speeding stop_go_30_pit_speeding
    disqualified_pit_speeding remove_best_lap_pit_speeding disqualified_ignored_mandatory_pit
    post_race_time disqualified_trolling disqualified_pit_entry disqualified_pit_exit
    disqualified_wrong_way drive_through_ignored_stint disqualified_ignored_stint
    disqualified_stint_limit
    """)
