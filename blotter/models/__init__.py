"""Models trained on the data lake: fraud, credit approval, behavior, volumes and anomalies."""
