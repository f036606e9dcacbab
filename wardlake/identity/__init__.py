"""Entity resolution: detect and merge duplicate person records."""

from wardlake.identity.candidates import duplicate_person_candidates
from wardlake.identity.merge import merge_duplicate_people

__all__ = ["duplicate_person_candidates", "merge_duplicate_people"]
