"""Column expressions for roster values: text cleaning, the number and date
rules, ages, BMI, and the text formats of report lines."""
