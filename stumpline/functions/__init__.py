"""Column expressions for the cricket text and number rules.

All of them are built from native Spark SQL functions, so they stay inside whole-stage
code generation and need no Python at run time.
"""

from stumpline.functions.numeric import (coalesce_zero, over_phase, overs_to_balls,
                                         safe_div)

__all__ = [
    "coalesce_zero", "over_phase", "overs_to_balls", "safe_div",
    
    
]
