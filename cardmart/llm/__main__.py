from cardmart.cli import main
from cardmart.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
