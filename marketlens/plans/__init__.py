"""The warehouse build, the semantic views and every report built on them."""
