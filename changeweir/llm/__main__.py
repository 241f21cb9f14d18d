"""``python -m changeweir.llm JOB --data-dir ... --output ...``"""

from changeweir.llm.command import main

if __name__ == "__main__":
    main()
