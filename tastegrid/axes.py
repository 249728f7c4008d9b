"""The two orientations of the rating matrix, which let user-based and movie-based variants share code."""

from dataclasses import dataclass

USER_MOVIE_KEY = ["user_id", "movie_id"]


@dataclass(frozen=True)
class Axis:
    """A view of the matrix as one vector per ``key``, indexed by ``across``."""

    name: str
    key: str
    across: str

    @property
    def other_key(self) -> str:
        """The name of the column that holds the second id of a pair on this axis."""
        return f"other_{self.key}"


USERS = Axis("user", key="user_id", across="movie_id")
MOVIES = Axis("movie", key="movie_id", across="user_id")
