"""Models that help the admissions team prioritize follow-up.

Predictive models train on data from before the last two full months and score later data. Features are point-in-time
correct: they use only what was known at prediction time.
"""
