"""Known values of the log's ``page`` column and expressions for matching them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, when

from ebbwatch.errors import SettingsError


@dataclass(frozen=True)
class Pages:
    """Mapping from each action used in features to its ``page`` value in the log.

    Feature columns are named after the actions, so a service with different page values keeps the
    same feature names. Matching is exact, including case and whitespace.
    """

    # Page values as logged by the player.
    play: str = "NextSong"
    cancellation: str = "Cancellation Confirmation"
    downgrade: str = "Downgrade"
    submit_downgrade: str = "Submit Downgrade"
    thumbs_down: str = "Thumbs Down"
    roll_advert: str = "Roll Advert"
    error: str = "Error"
    upgrade: str = "Upgrade"
    submit_upgrade: str = "Submit Upgrade"
    thumbs_up: str = "Thumbs Up"
    add_to_playlist: str = "Add to Playlist"
    add_friend: str = "Add Friend"
    help: str = "Help"
    about: str = "About"
    settings: str = "Settings"
    save_settings: str = "Save Settings"

    # Action groups for negative, positive and help-seeking signals.
    bad_actions: tuple[str, ...] = (
        "downgrade",
        "submit_downgrade",
        "thumbs_down",
        "roll_advert",
        "error",
    )
    good_actions: tuple[str, ...] = (
        "upgrade",
        "submit_upgrade",
        "thumbs_up",
        "add_to_playlist",
        "add_friend",
    )
    help_actions: tuple[str, ...] = ("help", "about", "settings", "save_settings")

    def __post_init__(self) -> None:
        for action in self.bad_actions + self.good_actions + self.help_actions:
            if not isinstance(getattr(self, action, None), str):
                raise SettingsError(
                    f"{action!r} is not the name of an action, such as 'thumbs_up'"
                )

    def matches(self, *actions: str) -> Column:
        """Check whether the row's page is one of ``actions``. A null page returns null."""
        return col("page").isin([getattr(self, action) for action in actions])

    def count(self, *actions: str) -> Column:
        """Return an aggregate that counts the rows whose page is one of ``actions``."""
        return count_if(self.matches(*actions))

    def visited(self, *actions: str) -> Column:
        """Return an aggregate that is 1 if any row's page is one of ``actions``, otherwise 0."""
        return (self.count(*actions) > 0).cast("int")

    def category(self) -> Column:
        """Categorize the row's page as play, cancellation, bad, good, help or other."""
        return (
            when(self.matches("play"), "play")
            .when(self.matches("cancellation"), "cancellation")
            .when(self.matches(*self.bad_actions), "bad")
            .when(self.matches(*self.good_actions), "good")
            .when(self.matches(*self.help_actions), "help")
            .otherwise("other")
        )


PAGES = Pages()
