"""The warehouse's datasets as DataFrame transformations: staging, intermediate and marts."""
