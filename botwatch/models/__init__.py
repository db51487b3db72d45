"""The bot classifier: feature assembly and boosted trees as one saved MLlib pipeline."""
